"""Match misspelled or shortened names to members, using the ids in the manually edited list as training labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.joins import with_match_flag, join_on, left_anti_join
from musterbook.operators.similarity import close_pairs
from musterbook.plans.engagements.edited import edited_mentions
from musterbook.plans.engagements.linking import NON_MEMBER, with_roster
from musterbook.plans.learning.cross_fitting import (
    predict_out_of_fold,
    report_evaluation,
)
from musterbook.sources.reports import Reports
from musterbook.workspace import resolve_output_folder, stage

# A member is suggested only if the predicted match probability exceeds this threshold.
MIN_MATCH_SCORE = 0.5


def get_unmatched_names_with_ids(edited: DataFrame, roster: DataFrame) -> DataFrame:
    """Return distinct (name, id) pairs for names not in the roster. ``is_current`` flags ids found in the roster."""
    names = (
        edited.filter(F.col("full_name") != "")
        .select("full_name", "member_id")
        .distinct()
    )
    return with_match_flag(
        left_anti_join(names, roster, ["full_name"]),
        roster,
        ["member_id"],
        "is_current",
    )


def suggest_members(labelled: DataFrame, roster: DataFrame) -> DataFrame:
    """Suggest the best match above ``MIN_MATCH_SCORE``, if any, for each name from ``get_unmatched_names_with_ids``.

    Names with a member's id provide positive examples, and names marked as non-members provide hard
    negatives. Features are derived only from the two names being compared.
    """
    label_kind = (
        F.when(F.bool_or("is_current"), "member")
        .when(F.bool_and(F.col("member_id").eqNullSafe(NON_MEMBER)), "outsider")
        .otherwise("unknown")
    )
    names = labelled.groupBy("full_name").agg(label_kind.alias("label_kind"))
    # Members who share a name are indistinguishable here, so use the lowest id for each name.
    members = roster.groupBy(F.col("full_name").alias("member_name")).agg(
        F.min("member_id").alias("suggested_id")
    )
    true_matches = labelled.join(
        roster.select("member_id", F.col("full_name").alias("member_name")), "member_id"
    )
    pairs = join_on(_generate_candidate_pairs(names, members), names, ["full_name"])
    pairs = with_match_flag(
        pairs, true_matches, ["full_name", "member_name"], "is_match"
    )
    label = F.when(F.col("label_kind") != "unknown", F.col("is_match"))
    scored = predict_out_of_fold(
        pairs,
        "full_name",
        label,
        _build_similarity_features(F.lower("full_name"), F.lower("member_name")),
    )
    best_match = F.max(
        F.struct(F.col("chances")[1].alias("score"), "member_name")
    ).alias("best")
    matches = (
        scored.groupBy("full_name")
        .agg(best_match)
        .select("full_name", "best.*")
        .filter(F.col("score") > MIN_MATCH_SCORE)
    )
    suggestions = names.join(
        join_on(matches, members, ["member_name"]), "full_name", "left"
    )
    return suggestions.select("full_name", "label_kind", "suggested_id", "score")


def evaluate_suggestions(suggestions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Compute recall on member names and the false positive rate on non-member names."""
    correct_ids = labelled.filter("is_current").withColumnRenamed(
        "member_id", "suggested_id"
    )
    flagged = with_match_flag(
        suggestions, correct_ids, ["full_name", "suggested_id"], "is_right"
    )

    def outcome_rate(label_kind: str, outcome: Column) -> Column:
        return F.avg(F.when(F.col("label_kind") == label_kind, outcome.cast("int")))

    return flagged.agg(
        outcome_rate("member", F.col("is_right")).alias("members_found"),
        outcome_rate("outsider", F.col("suggested_id").isNotNull()).alias(
            "outsiders_matched"
        ),
    )


def learn_name_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a member for each unmatched name in the manually edited list, and report out-of-fold metrics."""
    edited, roster = with_roster(
        Reports.open(spark, data_dir),
        lambda reports: edited_mentions(reports, "member_id"),
    )
    labelled = stage(get_unmatched_names_with_ids(edited, roster), "labelled")
    suggestions = stage(suggest_members(labelled, roster), "suggestions")
    folder = resolve_output_folder(spark, output_dir, "learn_name_matches")
    report_evaluation(evaluate_suggestions(suggestions, labelled), folder)
    return suggestions


def _first_word(name: Column) -> Column:
    return F.substring_index(name, " ", 1)


def _remaining_words(name: Column) -> Column:
    return F.substr(name, F.length(_first_word(name)) + 2)


def _generate_candidate_pairs(names: DataFrame, members: DataFrame) -> DataFrame:
    """Return name pairs that differ by at most two edits, a shortened first name or an extra leading word.

    Each member gets one blocking key per prefix of their first name, down to the initial, which avoids a
    cross join.
    """
    input_name = F.lower("full_name")
    member_name = F.lower("member_name")
    input_variants = names.select(
        "full_name",
        F.explode(F.array(input_name, _remaining_words(input_name))).alias("form"),
    )
    prefix_lengths = F.explode(
        F.sequence(F.lit(1), F.greatest(F.length(_first_word(member_name)), F.lit(1)))
    )
    shortened_name = F.concat_ws(
        " ", F.left(_first_word(member_name), "letters"), _remaining_words(member_name)
    )
    member_variants = members.withColumn("letters", prefix_lengths).select(
        "member_name", shortened_name.alias("form")
    )
    fuzzy_pairs = close_pairs(
        names.select("full_name"), members.select("member_name")
    ).drop("distance")
    return (
        join_on(input_variants, member_variants, ["form"])
        .drop("form")
        .union(fuzzy_pairs)
        .distinct()
    )


def _build_similarity_features(input_name: Column, member_name: Column) -> list[Column]:
    distance = F.levenshtein(input_name, member_name)
    remaining_words_match = _remaining_words(input_name) == _remaining_words(
        member_name
    )
    return [
        distance <= 1,
        distance / F.greatest(F.length(input_name), F.length(member_name)),
        F.sort_array(F.split(input_name, "")) == F.sort_array(F.split(member_name, "")),
        remaining_words_match,
        remaining_words_match
        & _first_word(member_name).startswith(_first_word(input_name)),
        _first_word(input_name) == _first_word(member_name),
        _remaining_words(input_name) == member_name,
    ]
