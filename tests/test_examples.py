"""Test each job on a few synthetic rows against hand-computed results."""

import hashlib
from datetime import date, datetime

import pytest

from musterbook.cli import batch_jobs
from tests.support import to_multiset, make_export, make_roster_export, rules

JOBS = batch_jobs()
NON_MEMBER = "non-athlete"
PRIOR_COLUMNS = "member_id first_name last_name member_group instagram"
EDITED_COLUMNS = (
    "member_id full_name engagement_type engagement_desc engagement_date status"
)
PRESS_COLUMNS = "member_s placement_date placement_format status"
FORM_RESPONSE_COLUMNS = (
    "form_name submitted person_name member_type activity_date detail"
)
TRACKER_COLUMNS = "athlete_s start_end_date campaign_name status department"

# Member IDs: A is Ana Vrend, B is Bo Vrend, and C1 and C2 share the name Cy Olk.
ROSTERS = {
    "roster_prior": make_export(
        PRIOR_COLUMNS,
        ("A", "Ana", "Vrend", "Ski", "@ana"),
        ("B", "Bo", "Vrend", "Ski", None),
        ("C1", "Cy", "Olk", "Run", None),
        ("C2", "Cy", "Olk", "Ski", None),
    ),
    "roster_current": make_roster_export("Ana Vrend", "Bo Vrend", ("Cy Olk", "Run")),
}


def day(month, day_of_month):
    return date(2025, month, day_of_month)


@pytest.fixture
def run(spark, make_data):
    """Return a helper that runs a job on ROSTERS plus the given tables and collects the named columns as a multiset."""
    return lambda job, columns, **tables: to_multiset(
        JOBS[job](spark, make_data(**ROSTERS | tables)).select(*columns.split())
    )


def test_standardize_names(run):
    cases = {
        "Dr. TAVI o'brel-munt": "Tavi O'Brel Munt",
        "Dr.Bo Élund": "Dr Bo élund",
        "İlvo": "İlvo",
        "??": "",
    }
    assert run(
        "standardize_names", "*", gatherings=make_export("contact", *zip(cases))
    ) == to_multiset(cases.items())


def test_names_are_corrected_once_and_linked_to_all_matching_members(run):
    tables = {
        "gatherings": make_export(
            "contact", ["anna vrend"], ["ANNE VREND"], ["Mr. Cy Olk"], ["Ivy"], [None]
        ),
        "manual_rules": rules(
            ("full_name", "Anna Vrend", "Ana Vrend"),
            ("full_name", "Anne Vrend", "Anna Vrend"),
        ),
    }
    assert run("correct_names", "*", **tables) == to_multiset(
        [
            ("anna vrend", "Ana Vrend", "Ana", "Vrend", True),
            ("ANNE VREND", "Anna Vrend", "Anna", "Vrend", True),
            ("Mr. Cy Olk", "Cy Olk", "Cy", "Olk", False),
            ("Ivy", "Ivy", "Ivy", "Ivy", False),
        ]
    )
    expected_links = [
        ("anna vrend", "A"),
        ("ANNE VREND", NON_MEMBER),
        ("Mr. Cy Olk", "C1"),
        ("Mr. Cy Olk", "C2"),
        ("Ivy", NON_MEMBER),
    ]
    assert run("link_names", "raw_name member_id", **tables) == to_multiset(
        expected_links
    )


def test_each_distinct_date_string_is_parsed_once(run):
    cases = {
        "45855.0": day(7, 17),
        "6/12-6/14/2025": day(6, 12),
        "7//16/25": day(7, 16),
        "July 4": day(7, 4),
    }
    tracker = make_export("start_end_date", *zip([*cases, "2/30/2025", None]))
    press_log = make_export("placement_date", ["July 4"], ["TBD"])
    expected = [*cases.items(), ("2/30/2025", None), ("TBD", None)]
    assert run(
        "parse_free_dates", "*", newsletters=tracker, press_placements=press_log
    ) == to_multiset(expected)


def test_profiles_are_normalized_to_handles(run):
    cases = {
        "@Ana": "ana",
        "https://www.photos.example/bo/?x=1": "bo",
        "cy, olk": "cy_olk",
        " @d": "@d",
        None: None,
    }
    tables = {
        "roster_prior": make_export("instagram", *zip(cases)),
        "manual_rules": rules(("handle", "cy", "cy_olk")),
    }
    assert run("normalize_handles", "row_no handle", **tables) == to_multiset(
        enumerate(cases.values(), 1)
    )


def test_signatures_are_deduplicated_and_counted_only_before_total_row(run):
    columns = "full_name campaign_name first_associated_date"
    shared_rows = [
        ("ana vrend", "Air", "1/2/25"),
        (None, "Snow", "13/1/2025"),
        ("Subtotal", "2"),
        (None, "Stray"),
    ]
    petitions = [
        *make_export(
            columns,
            *shared_rows,
            ("Ivy", "Air", "3/4/2025"),
            ("Total", "3", None),
            ("Bo Vrend", "Air", "1/2/25"),
        ),
        *make_export(columns, *shared_rows, ("Total", "2", None), file_id=2),
        *make_export(columns, ("Bo Vrend", "Cut off", "1/2/25"), file_id=3),
    ]
    actual = run(
        "petition_engagements",
        "member_id engagement_desc engagement_date",
        petitions=petitions,
    )
    assert actual == to_multiset(
        [("A", "Air", day(1, 2)), ("A", "Snow", None), (NON_MEMBER, "Air", day(3, 4))]
    )


def test_press_log_is_reconciled_with_oped_tracker(run):
    press_log = make_export(
        PRESS_COLUMNS,
        ("Ana & Bo Vrend; Ivy", "7/16/25", "op-ed", "Confirmed"),
        ("Ana Vrend", "Late 2025", "podcast", "Upcoming"),
        ("Bo Vrend", None, "article", "Upcoming"),
    )
    opeds = [("ana vrend", "Athlete", "2025-07-16")] * 2
    opeds += [("Cy Olk", "Athlete", "TBD"), ("Bo Vrend", "Science", "1/1/25")]
    tables = {
        "press_placements": press_log,
        "form_responses": make_export(
            FORM_RESPONSE_COLUMNS, *(("oped", None, *row) for row in opeds)
        ),
    }
    columns = "member_id engagement_desc engagement_date status quarter_label"
    assert run("press_engagements", columns, **tables) == to_multiset(
        [
            *(
                (member, "op-ed", day(7, 16), "Confirmed", "Q3")
                for member in ("A", "A", "B", NON_MEMBER)
            ),
            *((member, "op-ed", None, None, None) for member in ("C1", "C2")),
            ("A", "podcast", day(12, 1), "Upcoming", "Q4"),
        ]
    )
    assert run(
        "oped_reconciliation", "full_name known_to engagement_rows", **tables
    ) == to_multiset(
        [
            ("Ana Vrend", "both", 2),
            ("Bo Vrend", "log", 1),
            ("Ivy", "log", 1),
            ("Cy Olk", "tracker", 1),
        ]
    )


def test_grant_engagements_cover_all_three_grant_types(run):
    forms = make_export(
        FORM_RESPONSE_COLUMNS,
        ("grant", "noon", "Ana Vrend", None, "45855", "Film"),
        ("grant", "noon", "Bo Vrend", "Science", "1/2/25", "Study"),
        ("grant", "Bo Vrend (late), ,Ivy"),
        ("direct_grant", None, None, None, "1/2/25", "Trail"),
    )
    columns = "member_id full_name engagement_type engagement_desc engagement_date"
    assert run("grant_engagements", columns, form_responses=forms) == to_multiset(
        [
            ("A", "Ana Vrend", "grant_empowerment", "Film", day(7, 17)),
            ("B", "Bo Vrend", "grant_rapid_response", None, None),
            (NON_MEMBER, "", "grant_rapid_response", None, None),
            (NON_MEMBER, "Ivy", "grant_rapid_response", None, None),
            (NON_MEMBER, None, "grant_aaa", "Trail", None),
        ]
    )


def test_outreach_sheets_are_split_by_row_number(run):
    names_by_row_no = {
        1: ("The Vrends", "(group)"),
        2: (None, "Olk"),
        98: ("Cy", "Olk"),
        99: ("ana vrend", "sent"),
    }
    names_by_row_no |= {120: ("Ana Vrend", None), 121: ("Bo Vrend", None)}
    rows = make_export(
        "first_name last_name social_campaign",
        *((*row, "Coast") for row in names_by_row_no.values()),
    )
    tables = {
        "campaign_contacts": [
            row | {"row_no": row_no} for row, row_no in zip(rows, names_by_row_no)
        ],
        "manual_rules": rules(
            ("group_name", "The Vrends", "Ana Vrend, Bo Vrend"),
            ("oped_author", "Ana Vrend", None),
        ),
    }
    contacts = run(
        "campaign_engagements", "member_id engagement_type engagement_desc", **tables
    )
    assert contacts == to_multiset(
        (member, "pl_campaign", "Coast") for member in ("A", "B", "C1", "C2")
    )
    press_rows = run("campaign_press_rows", "row_no placement_format", **tables)
    assert press_rows == to_multiset(
        [(99, "stories"), (120, "stories"), (120, "op-ed"), (121, "stories")]
    )


def test_edited_engagements_are_linked_by_name_not_stale_id(run):
    edited = make_export(
        EDITED_COLUMNS,
        ("B", "ANA VREND", "talk", "x", "0-03-19"),
        ("B", "Ivy"),
        ("C2", "Cy Olk"),
        (None, None),
    )
    relinked = run(
        "edited_relink",
        "member_id first_name engagement_date",
        edited_engagements=edited,
    )
    assert relinked == to_multiset(
        [("A", "Ana", "0-03-19"), ("C1", "Cy", None), ("C2", "Cy", None)]
    )
    assert run(
        "stale_id_crosswalk",
        "stale_id member_id verdict is_best",
        edited_engagements=edited,
    ) == to_multiset(
        [("B", "A", "changed", True), ("B", NON_MEMBER, "lost", False)]
        + [("C2", "C1", "changed", True), ("C2", "C2", "same", False)]
    )


def test_edits_are_upserted_without_deleting_rows(run):
    tracker = make_export(
        TRACKER_COLUMNS, ("Ana Vrend, Bo Vrend, Ivy", "3/4/25", "Camp", "Planned")
    )
    engagement = ("newsletters_engagement", "Camp", "2025-03-04")
    edited = make_export(
        EDITED_COLUMNS,
        (None, "Ana Vrend", *engagement, "Done"),
        (None, "Ana Vrend", *engagement),
        (None, "Bo Vrend", "talk"),
    )
    merged = run(
        "review_edits_merge",
        "member_id status origin",
        newsletters=tracker,
        edited_engagements=edited,
    )
    assert merged == to_multiset(
        [("A", None, "reviewed"), ("B", "Planned", "source"), ("B", None, "added")]
    )


def test_ledger_records_outcome_of_each_source_row(run):
    forms = [("oped", None, "Ivy", "Athlete", "1/2/25")] * 2 + [
        ("oped", None, "Ivy", "Athlete"),
        ("oped", None, "Ivy"),
    ]
    tables = {
        "gatherings": make_export("contact", ("Cy Olk",), (None,)),
        "newsletters": make_export(
            TRACKER_COLUMNS, ("Ana Vrend, Ivy",), ("Ivy", None, None, "Cancelled")
        ),
        "press_placements": make_export(
            PRESS_COLUMNS, ("Ivy", "1/2/25", "op-ed"), ("Ivy",)
        ),
        "form_responses": make_export(
            FORM_RESPONSE_COLUMNS,
            *forms,
            ("grant",),
            ("grant", "Bo Vrend, Ivy", "Ana Vrend"),
        ),
    }
    oped_outcomes = [
        ("merged", 0, 0),
        ("merged", 0, 0),
        ("used", 1, 0),
        ("excluded", 0, 0),
    ]
    outcomes_by_table = {
        "gatherings": [("used", 2, 2), ("incomplete", 0, 0)],
        "newsletters": [("used", 2, 1), ("excluded", 0, 0)],
        "press_placements": [("used", 2, 0), ("incomplete", 0, 0)],
        "form_responses": [*oped_outcomes, ("incomplete", 0, 0), ("used", 3, 2)],
    }
    expected = [
        (table, 1, row_no, *row)
        for table, rows in outcomes_by_table.items()
        for row_no, row in enumerate(rows, 1)
    ]
    assert run("source_row_ledger", "*", **tables) == to_multiset(expected)


def test_namesakes_are_disambiguated_by_co_mentioned_members(run):
    tracker_rows = [
        ("Cy Olk, Cy Olk", None, "Alone"),
        ("Cy Olk, Ana Vrend", None, "Ski"),
        ("Cy Olk, Bo Vrend", None, "Met"),
    ]
    edited = make_export(
        EDITED_COLUMNS,
        ("C1", "Cy", "newsletters", "Camp"),
        ("B", "Bo", "appreciation_event", "Camp"),
    )
    edited += make_export(EDITED_COLUMNS, ("A", "Ana", "pr", "Camp"), file_id=2)
    columns = "engagement_desc mentions member_id met same_state same_group tied"
    assert run(
        "namesake_assignment",
        columns,
        newsletters=make_export(TRACKER_COLUMNS, *tracker_rows),
        edited_engagements=edited,
    ) == to_multiset(
        [
            ("Alone", 2, "C1", 0, 0, 0, True),
            ("Ski", 1, "C2", 0, 0, 1, False),
            ("Met", 1, "C1", 1, 0, 0, False),
        ]
    )


def test_engagement_summaries(run):
    raw_dates = ["2025-01-01", "2025-01-01", "2025-01-11", "2025-12-01"]
    edited = make_export(
        EDITED_COLUMNS,
        *((None, "Ana Vrend", "talk", "x", text) for text in raw_dates),
        (None, "Bo Vrend", "talk"),
    )
    columns = (
        "breakdown member_group members active_members engagements median_engagements"
    )
    groups = [("Ski", 2, 2, 5, 2.5), ("Run", 2, 0, 0, 0.0)]
    assert run("engagement_rollup", columns, edited_engagements=edited) == to_multiset(
        [
            (breakdown, *group)
            for breakdown in ("group", "group_level")
            for group in groups
        ]
        + [(breakdown, None, 4, 2, 5, 0.5) for breakdown in ("level", "all")]
    )
    top_members = run(
        "top_members_by_group",
        "member_group place member_id group_share",
        edited_engagements=edited,
    )
    assert top_members == to_multiset([("Ski", 1, "A", 0.8), ("Ski", 2, "B", 0.2)])
    gaps = run("member_activity_gaps", "*", edited_engagements=edited)
    assert gaps == to_multiset(
        [
            ("A", 3, 324, 2, 30),
            *((member, 0, None, 0, None) for member in ("B", "C1", "C2")),
        ]
    )


def test_distinct_signers_returns_grand_total_for_empty_input(run):
    assert run("approx_distinct_signers", "*") == to_multiset([(None, None, 0, 0)])


def test_date_repair_proposals_and_quality_report(run):
    edited_dates = [
        "0-03-19",
        "2003-04-25",
        "2003-04-25",
        "2026-01-01",
        "2025-01-01",
        "soon",
        "",
    ]
    edited = make_export("engagement_date", *zip(edited_dates))
    proposals = run("date_repair_proposals", "*", edited_engagements=edited)
    assert proposals == to_multiset(
        [("0-03-19", 1, day(3, 19)), ("2003-04-25", 2, day(3, 4)), ("soon", 1, None)]
    )
    tracker_dates = [None, " ", "2/30/2025", "1/2/2026", "July 16"]
    tracker = make_export(
        "start_end_date", *zip(tracker_dates), exported_at=datetime(2025, 8, 1)
    )
    quality = run("date_quality_report", "*", newsletters=tracker)
    assert quality == to_multiset(
        [("newsletters", 1, 5, 2, 1, 1, 1, day(7, 16), date(2026, 1, 2))]
    )


def test_roster_uses_prior_year_ids_and_first_row_attributes(run):
    members = [
        ("ana vrend", " Ski\t", "Deeper", "2/3/2016"),
        ("Ana Vrend", "Run"),
        ("Dee", "Run", None, "2/3/16"),
    ]
    tables = {
        "roster_current": make_roster_export(
            *members, columns="first_name member_group investment_level member_since"
        ),
        "manual_rules": rules(
            ("handle_override", "Dee", "dee"),
            ("extra_member", "Ed", None, {"member_group": "Ski"}),
        ),
    }
    dee_id, ed_id = (
        f"x_{hashlib.sha256(name).hexdigest()[:16]}" for name in (b"Dee", b"Ed")
    )
    assert run(
        "roster_build",
        "member_id member_group investment_level member_since handle",
        **tables,
    ) == to_multiset(
        [
            ("A", "Ski", "high", date(2016, 2, 3), "ana"),
            (dee_id, "Run", "low", None, "dee"),
            (ed_id, "Ski", *[None] * 3),
        ]
    )


def test_split_press_names_expands_shared_surnames(run):
    press_log = make_export("member_s", ("Al & Bo Vrend; ;Al Snorb & Cy Olk",), (None,))
    names = enumerate(["Al Vrend", "Bo Vrend", "", "Al Snorb Olk", "Cy Olk"], 1)
    assert run(
        "split_press_names", "name_no raw_name", press_placements=press_log
    ) == to_multiset([*names, (1, None)])


def test_only_null_attributes_are_patched(run):
    edited = make_export(
        "member_id full_name first_name",
        ("A", "anna", ""),
        ("Z", None),
        (None, "Bo Vrend"),
    )
    columns = "full_name first_name last_name member_group filled_count"
    assert run(
        "patch_member_attributes", columns, edited_engagements=edited
    ) == to_multiset(
        [
            ("anna", "", "Vrend", "Ski", 1),
            (None, None, None, None, 0),
            ("Bo Vrend", None, None, None, 0),
        ]
    )


def test_member_profiles_and_group_metrics(run):
    accounts = [("ana", "Athlete", "10", "1%"), ("ana", "Athlete", "40", "25%")]
    tables = {
        "edited_engagements": make_export(
            EDITED_COLUMNS, (None, "Ana Vrend", "grant_x"), (None, "Cy Olk", "grant_x")
        ),
        "social_accounts": make_export(
            "username relationship_tags followers avg_eng_rate_of_all_posts", *accounts
        ),
    }
    profiles = run(
        "member_engagement_profile",
        "member_id engagements n_grant n_social type_count",
        **tables,
    )
    assert profiles == to_multiset(
        [("A", 3, 1, 2, 2), ("B", 0, 0, 0, 0), ("C1", 1, 1, 0, 1), ("C2", 1, 1, 0, 1)]
    )
    assert run("members_without_engagement", "member_id", **tables) == to_multiset(
        [["B"]]
    )
    assert run("social_reach_by_group", "*", **tables) == to_multiset(
        [("Ski", 1, 40.0, None, None, 0.25)]
    )
    assert run(
        "relative_engagement", "member_group engagements relative_diff", **tables
    ) == to_multiset(
        [("Ski", 1, -1 / 3), ("Run", 2, 1 / 3), ("Ski", 2, 1.0), ("Run", 0, -1.0)]
    )


def test_reach_counts_each_member_once(run):
    members = [
        ("Ana Vrend", "Ski", " vt"),
        ("Bo Vrend", "Ski", "VT"),
        ("Cy Olk", "Run", ""),
    ]
    tables = {
        "roster_current": make_roster_export(
            *members, columns="first_name member_group mailing_state"
        ),
        "campaign_contacts": make_export(
            "first_name social_campaign", ("Ana Vrend, Ana Vrend, Cy Olk, Ivy", "Coast")
        ),
        "petitions": make_export(
            "full_name campaign_name", ("Ana Vrend", "Coast"), ("Total",)
        ),
    }
    reach = run("campaign_reach_by_state", "*", **tables)
    assert reach == to_multiset(
        [("Coast", "VT", 1, 1, 1, 0.5), ("Coast", "unknown", 2, 0, 2, 1.0)]
    )
