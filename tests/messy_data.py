"""Synthetic report tables with edge cases in nearly every cell and a few heavily repeated names."""

import random
from datetime import datetime, timedelta

from musterbook.sources.schemas import SOCIAL_METRICS
from tests.support import rules

PEOPLE = [
    "Ana Vrend",
    "Bo Snorb",
    "Cy O'Brel",
    "Élo Munt",
    "Dee Van Plok",
    "Solo",
    "Жора Плим",
    "Fen Quil",
    "Gus Trel",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "??",
    "NA",
    "TK Later",
    "Dr.",
    "Dr. ",
    "Dr Dr Ana Vrend",
    "Dr.Bo Snorb",
    "Miss",
    "x\ny",
]
NAME_VARIANTS = [
    *(
        "ana vrend",
        "MRS.\u00a0Ana\tVrend",
        " Ana-Vrend* ",
        "Anna Vrend",
        "An Vrend",
        "Bob Snorb",
        "cy o'brel",
    ),
    *(
        "Cy O’Brel",
        "E\u0301lo Munt",
        "Loop One",
        "Gone",
        "Padded",
        "Sum",
        "Hal Extra",
        "Ivy Stranger",
        "Total",
    ),
]
SHARED_SURNAMES = [
    "Ana & Bo Vrend",
    " Al & Cy & Bo Snorb ",
    "A & B",
    "X &  & Y Z",
    "& Q",
    "Q &",
]
NAMES = PEOPLE * 3 + EDGE_CASE_NAMES + NAME_VARIANTS
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "Spring: Supper: Two",
    ":\n x",
    'say "hi",\r\nthen\\',
    " padded ",
    "Called Off",
    "#1",
]
TEXTS += ["a\0b", "\N{BOM}mark", "\r", chr(0xFFFF)]
FREE_DATES = [
    *(
        "0001-01-01",
        "1582-10-10",
        "7/16-",
        "7///16",
        "1/2-112/4/26",
        "1/2-x12/4/26",
        "00045854",
        "may 5, 0000",
    ),
    *(
        None,
        "",
        "\u00a0",
        "TBD",
        "2025-07-16",
        "2025-07-16\n",
        "2025-7-16",
        "2025-02-30",
        "45854",
        "45854.00",
    ),
    *(
        "45854.",
        "2958465",
        "2958466",
        "9" * 20,
        "7/16/25",
        "7//16/2025",
        "7/16",
        "2025/7/16",
        "7/16/202",
        "2/29",
    ),
    *(
        "7/16-7/18/2024",
        "7/16 - 7/18/24",
        "7/16, 7/23",
        "7/16,2023, 12345",
        "7/16/25-2026",
        "week of 7/16",
        "13/1/25",
    ),
    *(
        "July 16, 2025",
        "JUL 16 2025",
        "july 16",
        "Dec 2025",
        "Sept 3",
        "Late 2025",
        "12/1/2025",
        "1/5/2026",
        "May 32",
    ),
]
STRICT_DATES = [
    None,
    "",
    "7/16/2025",
    "07/16/25",
    "1/2/2025",
    "2/30/2025",
    " 7/16/2025",
    "7/16/2025\n",
    "1/1/0000",
]
EDITED_DATES = [
    None,
    "",
    "2025-07-16",
    "2025-7-1",
    "2026-01-05",
    "0-07-16",
    "2024-12-31",
    "2025-11-30",
    " 2025-07-16",
]
IDS = [None, "", "  ", "M1", "M2", "M3", "M4", "M5", "M6", "M7", "m1", "x_old", "x1"]
PROFILES = [
    *(
        None,
        "",
        "n/a",
        "@Ana",
        " @ana",
        "@@bo",
        "https://www.photos.example/cy/?hl=en",
        "photos.example/",
        "www.dee/",
    ),
    *(
        "photos.example/www.fen//",
        "photosXexample/gus",
        "ana, bo",
        "bo/, x",
        "wrong",
        "solo\u00a0",
        "/",
        "elo?x\ny",
    ),
]
NUMBERS = [
    None,
    "",
    "N/A",
    "-",
    "1,2",
    " 12 ",
    "12.5%",
    "%5",
    "5%%",
    "-3",
    "0",
    ".5",
    "5.",
    "1e3",
    "NaN",
    "1d",
    "7\n",
]
GROUPS = [
    None,
    "",
    "NA",
    "<NA>",
    "Creative",
    "science",
    *["Ski", " Ski\t", "Run", "Climb"] * 3,
]
TYPES = [
    None,
    "",
    "pr",
    "petitions",
    "grant_aaa",
    "grantee",
    "newsletters_engagement",
    "appreciation_event",
]

RULES = rules(
    ("full_name", "Anna Vrend", None),
    ("full_name", "Anna Vrend", "Ana Vrend"),
    ("full_name", "Anna Vrend", "Bo Snorb"),
    ("full_name", "An Vrend", "Anna Vrend"),
    ("full_name", "Bob Snorb", "Bo Snorb"),
    ("full_name", "Fen Quil", "Fen Quil"),
    ("full_name", "cy o'brel", "Cy O'Brel"),
    ("full_name", "Loop One", "Loop Two"),
    ("full_name", "Loop Two", "Loop One"),
    ("full_name", "Into Loop", "Loop One"),
    ("full_name", "Gone", ""),
    ("full_name", "Padded", " Pad  Ded "),
    ("full_name", "Sum", "Subtotal"),
    ("group_name", "The Crew", "Ana Vrend,Bob Snorb, ,Ivy Stranger"),
    ("newsletter_name", "Host: Bo", "Dr. Bo Snorb"),
    ("handle", "wrong", "ana"),
    ("username", "__bo", "bo"),
    ("handle_override", "Gus Trel", "gus"),
    ("handle_override", "Hal Extra", "hal"),
    ("type_label", "pr", "pr_placement"),
    ("type_label", "petitions", "petition"),
    ("date_repair", "0-07-16", "2026-07-16"),
    ("date_repair", "2025-01-02", "later"),
    ("oped_author", "Ana Vrend", None),
    ("oped_author", "Ana Vrend", None),
    ("cancelled_campaign", "Called Off", None),
    (
        "extra_member",
        "Hal Extra",
        None,
        {"investment_level": "med", "member_group": "Bike", "member_status": "New"},
    ),
    (
        "extra_member",
        "Hal Extra",
        None,
        {"investment_level": "low", "member_group": "Run", "member_status": None},
    ),
    ("extra_member", "Jo Idle", None, None),
    ("extra_member", "Ana Vrend", None, None),
)


def generate_messy_tables(seed=7):
    rng = random.Random(seed)

    def generate_delimited_values(separator, pool):
        return [
            None,
            *(
                separator.join(filter(None, rng.choices(pool, k=rng.randrange(6))))
                for _ in range(60)
            ),
        ]

    def generate_table(rows_per_file, sparsity=2, **pools):
        rows = []
        for file_id, num_rows in enumerate(rows_per_file, 1):
            exported_at = datetime(2025, 7, 13, 23, 59) + timedelta(
                days=rng.choice([-90, 0, 0, 1, 3, 150])
            )
            for row_no in rng.sample(range(1, sparsity * num_rows + 1), num_rows):
                cells = {column: rng.choice(pool) for column, pool in pools.items()}
                rows.append(
                    {
                        "file_id": file_id,
                        "row_no": row_no,
                        "exported_at": exported_at,
                        **cells,
                    }
                )
        rng.shuffle(rows)
        return rows

    names_with_notes = [
        *NAMES,
        "Host: Bo",
        " Host: Bo (late)",
        "Ana Vrend (a, b)",
        "(x) Bo (y) Snorb",
        "and Dr. Fen Quil",
    ]
    last_names = [None] * 8 + ["", "Vrend"]
    return {
        "manual_rules": RULES,
        "roster_prior": generate_table(
            [20, 1, 15],
            member_id=IDS,
            first_name=NAMES,
            last_name=last_names,
            member_type=[None, "Athlete", "Athlete", "Science"],
            member_group=GROUPS,
            instagram=PROFILES,
        ),
        "roster_current": generate_table(
            [30, 5, 3, 6, 25, 20],
            first_name=NAMES,
            last_name=last_names,
            investment_level=[None, "", "Higher", "Further", "Deeper", "deeper"],
            member_group=GROUPS,
            member_status=[None, "Prospect"],
            member_since=STRICT_DATES,
            mailing_zip=TEXTS,
            mailing_state=[None, " ", "co", " CO ", "UT"],
        ),
        "campaign_contacts": generate_table(
            [90, 10],
            first_name=[*NAMES, "The Crew", "Solo,,Bo"],
            last_name=last_names,
            social_campaign=TEXTS,
        ),
        "press_placements": generate_table(
            [120, 1],
            member_s=generate_delimited_values(";", [*NAMES, *SHARED_SURNAMES]),
            placement_date=FREE_DATES,
            placement_format=[None, "op-ed", "op-ed", "Op-Ed", "stories"],
            status=[None, "Confirmed"],
        ),
        "form_responses": generate_table(
            [100, 1, 1, 2, 3, 3, 40],
            form_name=["grant", "oped", "direct_grant", "other"],
            submitted=generate_delimited_values(",", names_with_notes),
            person_name=NAMES,
            member_type=[None, "Athlete", "Athlete", "Science", "science"],
            activity_date=FREE_DATES,
            detail=TEXTS,
        ),
        "newsletters": generate_table(
            [100, 30],
            athlete_s=generate_delimited_values(",", names_with_notes),
            start_end_date=FREE_DATES,
            campaign_name=TEXTS,
            status=[None, "Complete", "Complete", "Cancelled", "Canceled", "cancelled"],
            department=[None, "Small GRANTS", "Policy"],
        ),
        "gatherings": generate_table([90, 1, 40, 20], contact=NAMES, event_name=TEXTS),
        "social_accounts": generate_table(
            [60, 30, 30],
            username=[
                None,
                "",
                "ana",
                "Ana",
                "__bo",
                "bo",
                "cy",
                "gus",
                "hal",
                "nobody",
            ],
            relationship_tags=[
                None,
                "Athlete",
                '"Athlete"',
                'Athlete"',
                '""Athlete""',
                "athlete",
                '"',
            ],
            **dict.fromkeys(SOCIAL_METRICS, NUMBERS),
        ),
        "petitions": generate_table(
            [60] * 8 + [1, 3],
            # Large gaps in row_no make blocks span the chunks in which files are processed.
            sparsity=700,
            full_name=[None] * 90
            + NAMES
            + ["Subtotal"] * 20
            + ["SUBTOTAL:", "total", "Total", "Total"],
            campaign_name=[*TEXTS, "0", "1", "2.0", "3", "2.00"],
            first_associated_date=STRICT_DATES,
        ),
        "edited_engagements": generate_table(
            [120, 60],
            member_id=[*IDS, "non-athlete"],
            full_name=NAMES,
            first_name=[None, "", "Typed"],
            last_name=[None, "Typed"],
            engagement_type=TYPES,
            engagement_desc=[*TEXTS, "op-ed"],
            engagement_date=EDITED_DATES,
            status=[None, "Complete"],
            department=[None, "Policy"],
        ),
    }
