"""Tests for streaming jobs with late-arriving data and a failure between writing a batch and committing it."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from musterbook.sources.reports import Reports
from musterbook.sources.stored_table import VersionedTable
from musterbook.streaming.attendance import EngagementFeed, WeeklyMatchRate
from musterbook.streaming.job import read_inbox
from musterbook.streaming.petitions import PetitionSignatures
from musterbook.streaming.social import LatestSocialFigures
from musterbook.streaming.uploads import CurrentExports
from tests.support import (
    to_multiset,
    make_export,
    make_roster_export,
    rules,
    make_upload,
    write_rows,
)

MONDAY = datetime(2025, 6, 2)
SUNDAY = datetime(2025, 6, 8, 23, 59)
MARCH = datetime(2025, 3, 5)


@pytest.fixture
def reports(spark, make_data):
    data_dir = make_data(
        roster_current=make_roster_export("Ana Vrend"),
        roster_prior=make_export(
            "first_name member_id", ("Ana Vrend", "M1"), ("Ana Vrend", "M2")
        ),
        manual_rules=rules(("username", "__ana", "ana")),
    )
    return Reports.open(spark, data_dir)


@pytest.fixture
def run_with_a_stop(reports, tmp_path, monkeypatch):
    def run(job_class, first_batch, second_batch):
        (table,), inbox, original_upsert = (
            job_class.streams,
            f"{tmp_path}/inbox",
            VersionedTable.upsert,
        )

        def upsert_then_fail(*args):
            original_upsert(*args)
            raise RuntimeError("stopped")

        write_rows(f"{inbox}/{table}.parquet/first.parquet", table, first_batch)
        job_class(reports, str(tmp_path)).watch(inbox)
        write_rows(f"{inbox}/{table}.parquet/second.parquet", table, second_batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(VersionedTable, "upsert", upsert_then_fail)
            job_class(reports, str(tmp_path)).watch(inbox)
        job_class(reports, str(tmp_path)).watch(inbox)
        return job_class(reports, str(tmp_path)).result()

    return run


def test_engagement_feed(spark, reports, tmp_path):
    inbox = f"{tmp_path}/inbox"
    write_rows(
        f"{inbox}/gatherings.parquet/1.parquet",
        "gatherings",
        make_export("contact", ("ana vrend",), (None,)),
    )
    write_rows(
        f"{inbox}/gatherings.parquet/2.parquet",
        "gatherings",
        make_export("contact", ("Ivy",), file_id=2),
    )
    write_rows(f"{inbox}/newsletters.parquet/1.parquet", "newsletters", [])
    streams = {
        table: read_inbox(spark, inbox, table, files_per_batch=1)
        for table in EngagementFeed.streams
    }
    EngagementFeed(reports, str(tmp_path)).query(**streams).start().awaitTermination()
    late_rows = make_export(
        "athlete_s status",
        ("Ivy, Ivy", "Done"),
        ("Ana Vrend", "Canceled"),
        file_id=3,
        exported_at=MARCH,
    )
    write_rows(f"{inbox}/newsletters.parquet/2.parquet", "newsletters", late_rows)
    job = EngagementFeed(reports, str(tmp_path))
    job.watch(inbox)
    job.watch(inbox)
    assert to_multiset(
        job.result().select("file_id", "row_no", "member_id", "status")
    ) == to_multiset(
        [
            (1, 1, "M1", None),
            (1, 1, "M2", None),
            (2, 1, "non-athlete", None),
            *[(3, 1, "non-athlete", "Done")] * 2,
        ]
    )


def test_weekly_match_rate(run_with_a_stop):
    first_batch = make_export("contact", ("Ana Vrend",), ("??",), exported_at=SUNDAY)
    second_batch = make_export("contact", ("Ivy",), file_id=2, exported_at=MONDAY)
    second_batch += make_export("contact", (None,), file_id=3, exported_at=MARCH)
    expected = [(date(2025, 6, 2), 3, 1, 1, 0.5), (date(2025, 3, 3), 1, 1, 0, None)]
    assert to_multiset(
        run_with_a_stop(WeeklyMatchRate, first_batch, second_batch)
    ) == to_multiset(expected)


def test_petition_signatures(spark, run_with_a_stop, tmp_path):
    columns = "full_name campaign_name"
    first_batch = make_export(
        columns,
        ("Ana", "Coast"),
        (None, "Coast"),
        ("Bo", "Coast"),
        ("Total",),
        exported_at=MONDAY,
    )
    second_batch = make_export(
        columns, ("ANA", "Coast"), ("Total",), file_id=2, exported_at=MARCH
    )
    truncated_export = make_export(columns, ("Cy", "Coast"), file_id=3)
    expected = [
        ("Ana", "Coast", MARCH, MONDAY, 3, 2),
        ("Bo", "Coast", MONDAY, MONDAY, 1, 1),
    ]
    assert to_multiset(
        run_with_a_stop(
            PetitionSignatures, first_batch, second_batch + truncated_export
        )
    ) == to_multiset(expected)
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/files_without_total").select("file_id")
    ) == to_multiset([(3,)])


def test_latest_social_metrics(reports, run_with_a_stop, tmp_path):
    columns = "username followers total_emv"
    first_batch = make_export(
        columns,
        ("ana", "120", "9"),
        ("ana", "130", "-"),
        ("bo", "7", "1"),
        ("", "1"),
        exported_at=MONDAY,
    )
    second_batch = make_export(
        columns, ("__ana", "100", "5"), ("bo", "N/A", "2"), file_id=2, exported_at=MARCH
    )
    expected = [("ana", MONDAY, 130.0, None, 30.0, 3), ("bo", MONDAY, 7.0, 1.0, 0.0, 1)]
    assert to_multiset(
        run_with_a_stop(LatestSocialFigures, first_batch, second_batch)
    ) == to_multiset(expected)
    third_batch = make_export(
        columns, ("ana", "150", "3"), file_id=3, exported_at=SUNDAY
    )
    write_rows(
        f"{tmp_path}/inbox/social_accounts.parquet/third.parquet",
        "social_accounts",
        third_batch,
    )
    job = LatestSocialFigures(reports, str(tmp_path))
    job.watch(f"{tmp_path}/inbox")
    assert to_multiset(job.result()) == to_multiset(
        [("ana", SUNDAY, 150.0, 3.0, 50.0, 4), expected[1]]
    )


def test_current_exports(spark, run_with_a_stop, tmp_path):
    first_batch = [
        make_upload(1, "a.csv", "newer", day=5),
        make_upload(2, "b.csv", "older", day=5),
    ]
    # The non-UTF-8 upload is a synthetic test case.
    second_batch = [
        make_upload(3, "a.csv", "older,late"),
        make_upload(4, "a.csv", b"\xff", day=9),
        make_upload(5, "b.csv", "x,y", day=6),
    ]
    result_df = run_with_a_stop(CurrentExports, first_batch, second_batch).drop(
        "folder", "modified_at"
    )
    assert to_multiset(result_df) == to_multiset(
        [("a.csv", 1, 1, 2), ("b.csv", 5, 2, 2)]
    )
    contents = {file.name: file.read_text() for file in tmp_path.glob("clean/north/*")}
    assert contents == {"a.csv": '"newer"\n', "b.csv": '"x","y"\n'}
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/unreadable_files").select("file_id")
    ) == to_multiset([(4,)])
