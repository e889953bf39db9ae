import csv

import pytest
from musterbook.plans.uploads import completeness
from musterbook.sources.reports import read_table
from musterbook.sources.schemas import UPLOADED_REPORTS
from tests.support import (
    to_multiset,
    make_roster_export,
    rules,
    sheet,
    make_upload,
    make_workbook,
    write_data,
)

SIGNATURE_ROWS = [
    ["First Associated Date", None, "Full Name  ↑", "Campaign Name"],
    ["1/2/25", None, "Dr. ana vrend", "Keep It Wild"],
    ["1/3/2025", None, None, "Clean Coast"],
    [],
    [None, "Count", "Subtotal", "2"],
    ["never", None, "Ivy Stranger", "Clean Coast"],
    [None, "Count", "Subtotal", "1"],
    [None, "Count", "Total", "3"],
    ["For staff only"],
]
PETITION_ROWS = [["Signers"], *[[]] * 10, *SIGNATURE_ROWS]
PETITION_CSV = "".join(
    ",".join(cell or "" for cell in row + [None] * (4 - len(row))) + "\r\n"
    for row in PETITION_ROWS
)
GUESTS_CSV = (
    "\N{BOM},Contact,EventName,2025 Miles,Paid?,Note,note ,,Big\n"
    "1,Bo,,1.5,T,NA,x,,2147483648,ragged\n"
    "-2,NA,Supper, 3 ,,,,\n"
)

# The corrupt uploads are synthetic test cases.
UPLOADS = [
    make_upload(1, "Signers.xlsx", make_workbook(sheet(PETITION_ROWS)), day=2),
    make_upload(2, "petitions.csv", "old", day=1),
    make_upload(3, "Signers.xlsx", make_workbook(sheet(PETITION_ROWS))[:200], day=3),
    make_upload(4, "petitions.csv", PETITION_CSV, folder="../south"),
    make_upload(5, "gatherings.csv", "Contact,Event\nAna,Supper\n"),
    make_upload(6, "gatherings.csv", GUESTS_CSV),
    make_upload(7, "gatherings.csv", "Contact,Event\nAna,Supper\n", folder="../south"),
    make_upload(8, "SIGNERS.XLSX", make_workbook(sheet(SIGNATURE_ROWS))),
    make_upload(9, "empty.csv", b""),
    make_upload(10, "latin.csv", b"caf\xe9"),
    make_upload(11, "blank.v2.xlsx", make_workbook(sheet([[None, "NA"]]))),
    make_upload(
        12,
        "outreach.csv",
        "Note\nFirst Name,Last Name,Social Campaign\nAna,Vrend,Coast\nBo Snorb,,\n",
    ),
]


@pytest.fixture(scope="module")
def uploads(tmp_path_factory):
    return write_data(
        tmp_path_factory.mktemp("uploads"),
        raw_exports=UPLOADS,
        manual_rules=rules(("file_name", "Signers.xlsx", "petitions.csv")),
        roster_current=make_roster_export("Ana Vrend"),
    )


def test_upload_status_covers_every_chapter_and_report(spark, make_data):
    data_dir = make_data(
        raw_exports=[
            *UPLOADS,
            make_upload(13, "newsletters.csv", b"\xff"),
            make_upload(14, "notes.txt", "", folder="west"),
        ],
        manual_rules=rules(("file_name", "Signers.xlsx", "petitions.csv")),
    )
    statuses = completeness.chapter_upload_status(spark, data_dir).collect()
    assert len(statuses) == 3 * len(UPLOADED_REPORTS)
    assert to_multiset(
        row for row in statuses if row.status != "missing"
    ) == to_multiset(
        [
            ("north", "petitions", "ready", 1, True),
            ("north", "gatherings", "ready", 6, False),
            ("north", "newsletters", "unreadable", None, False),
            ("../south", "petitions", "ready", 4, False),
            ("../south", "gatherings", "invalid", 7, False),
        ]
    )
