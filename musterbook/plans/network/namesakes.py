"""Disambiguation of mentions whose name matches several members, based on the activity's other attendees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import empty_to_null
from musterbook.operators.columns import union_by_name
from musterbook.operators.dedupe import keep_first
from musterbook.operators.joins import left_semi_join, grid_join, join_on, salted_join
from musterbook.operators.lookups import KeyFilter
from musterbook.operators.positions import POSITION
from musterbook.plans.engagements.combined import stage_candidate_mentions_and_roster
from musterbook.plans.engagements.linking import is_member
from musterbook.plans.roster.build import member_names
from musterbook.plans.roster.exports import get_current_members, get_prior_members
from musterbook.sources.reports import Reports
from musterbook.workspace import release, stage

ACTIVITY_KEY = ("engagement_type", "engagement_desc", "engagement_date")

# Columns used to rank candidates, highest priority first.
EVIDENCE_COLUMNS = ("met", "same_state", "same_group")

# Engagement type prefixes that identify in-person meetings.
MEETING_TYPES = ("newsletters", "appreciation")


def member_backgrounds(reports: Reports) -> DataFrame:
    """Return each member's group and state, where known, with a ``namesakes`` flag for shared names.

    Namesakes share one row of the current roster, so the group is looked up by member id in the prior-year roster.
    The state comes from the first current-year row with that name and group.
    """
    members = stage(member_names(reports), "roster")
    namesake_flags = members.groupBy("full_name").agg(
        (F.count("*") > 1).alias("namesakes")
    )
    prior = get_prior_members(reports).select(
        "member_id", *POSITION, empty_to_null("member_group").alias("member_group")
    )
    state = empty_to_null(F.upper(F.trim("mailing_state"))).alias("state")
    current = get_current_members(reports).select(
        "full_name", "member_group", *POSITION, state
    )
    for lookup, join_keys in (
        (prior, ["member_id"]),
        (current.dropna(subset="member_group"), ["full_name", "member_group"]),
    ):
        members = join_on(
            members,
            keep_first(lookup, join_keys, POSITION).drop(*POSITION),
            join_keys,
            "left",
        )
    return join_on(members, namesake_flags, ["full_name"])


def stage_namesake_activity_mentions(
    mentions: DataFrame, members: DataFrame
) -> DataFrame:
    """Stage mention counts by activity and name for activities with a shared name, plus a few false positives."""
    activity_mentions = mentions.select(
        F.struct(*ACTIVITY_KEY).alias("activity"), "full_name"
    )
    name_filter = KeyFilter.of(members.filter("namesakes").select("full_name"))
    activity_filter = KeyFilter.of(
        name_filter.sift(activity_mentions, "full_name").select("activity")
    )
    counts = (
        activity_filter.sift(activity_mentions, "activity")
        .groupBy("activity", "full_name")
        .agg(F.count("*").alias("mentions"))
    )
    staged_counts = stage(counts, "names")
    release(name_filter.table, activity_filter.table)
    return staged_counts


def disambiguate_namesakes(
    mentions: DataFrame, members: DataFrame, edited: DataFrame
) -> DataFrame:
    """Select the candidate who best matches the co-attendees for each activity and shared name.

    Co-attendees are the activity's members with a unique name. Ties go to the lowest id and are flagged in ``tied``.
    """
    mention_counts = stage_namesake_activity_mentions(mentions, members)
    attendees = stage(
        salted_join(mention_counts, members, ["full_name"], F.col("activity"), "inner"),
        "present",
    )
    candidates = attendees.filter("namesakes")
    co_attendees = attendees.filter(~F.col("namesakes") & is_member())
    scored = join_on(
        candidates,
        _count_known_co_attendees(candidates, co_attendees, edited),
        ["activity", "member_id"],
        "left",
    )
    for attribute, evidence_column in (
        ("state", "same_state"),
        ("member_group", "same_group"),
    ):
        attribute_counts = (
            co_attendees.dropna(subset=attribute)
            .groupBy("activity", attribute)
            .agg(F.count("*").alias(evidence_column))
        )
        scored = join_on(scored, attribute_counts, ["activity", attribute], "left")
    mention_key = ("full_name", "activity", "mentions")
    grouped_by_score = scored.fillna(0, list(EVIDENCE_COLUMNS)).groupBy(
        *mention_key, *EVIDENCE_COLUMNS
    )
    candidate_per_score = grouped_by_score.agg(
        F.min("member_id").alias("member_id"), (F.count("*") > 1).alias("tied")
    )
    best_candidate = F.max_by(
        F.struct("member_id", *EVIDENCE_COLUMNS, "tied"), F.struct(*EVIDENCE_COLUMNS)
    ).alias("best")
    return (
        candidate_per_score.groupBy(*mention_key)
        .agg(best_candidate)
        .select("full_name", "activity.*", "mentions", "best.*")
    )


def namesake_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mention of a shared name to one member, ranking by acquaintances, state and group."""
    reports = Reports.open(spark, data_dir)
    return disambiguate_namesakes(
        *stage_candidate_mentions_and_roster(reports, member_backgrounds),
        reports["edited_engagements"],
    )


def _count_known_co_attendees(
    candidates: DataFrame, co_attendees: DataFrame, edited: DataFrame
) -> DataFrame:
    """Count, per activity, the co-attendees that each candidate has met in person.

    Only candidates are paired with other attendees. Grid joins handle skew: one meeting may hold a third of all
    attendees, and one candidate may appear in every meeting. Each candidate and activity is joined to the smaller of
    its acquaintance and co-attendee lists, to avoid a cross product of an active member's activities and acquaintances.
    """
    is_in_person = F.col("engagement_type").rlike(
        f"^({'|'.join(MEETING_TYPES)})"
    ) & F.isnotnull("engagement_desc")
    meeting_key = F.struct("engagement_desc", "engagement_date").alias("meeting")
    attendance = edited.filter(is_in_person).select(meeting_key, "member_id").distinct()
    namesake_flags = (
        union_by_name(candidates, co_attendees)
        .select("member_id", "namesakes")
        .distinct()
    )
    meeting_attendees = stage(
        salted_join(
            attendance, namesake_flags, ["member_id"], F.col("meeting"), "inner"
        ),
        "guests",
    )
    unambiguous_attendees = meeting_attendees.filter("NOT namesakes").selectExpr(
        "meeting", "member_id AS companion"
    )
    meeting_pairs = grid_join(
        meeting_attendees.filter("namesakes"), unambiguous_attendees, ["meeting"]
    )
    acquaintances = stage(
        meeting_pairs.select("member_id", "companion").distinct(), "acquainted"
    )
    activity_attendees = co_attendees.selectExpr("activity", "member_id AS companion")
    candidate_keys = candidates.select("activity", "member_id")
    for df, join_key, count_column in (
        (acquaintances, "member_id", "acquaintances"),
        (activity_attendees, "activity", "companions"),
    ):
        candidate_keys = join_on(
            candidate_keys,
            df.groupBy(join_key).agg(F.count("*").alias(count_column)),
            [join_key],
        )
    candidate_keys = stage(
        candidate_keys.selectExpr(
            "activity", "member_id", "acquaintances <= companions AS knows_few"
        ),
        "asking",
    )
    known_co_attendees = union_by_name(
        left_semi_join(
            grid_join(candidate_keys.filter("knows_few"), acquaintances, ["member_id"]),
            activity_attendees,
            activity_attendees.columns,
        ),
        left_semi_join(
            grid_join(
                candidate_keys.filter("NOT knows_few"), activity_attendees, ["activity"]
            ),
            acquaintances,
            acquaintances.columns,
        ),
    )
    return known_co_attendees.groupBy("activity", "member_id").agg(
        F.count("*").alias("met")
    )
