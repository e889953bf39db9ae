import pytest

from musterbook.cli import STREAMING_JOBS, batch_jobs, main
from musterbook.sources.schemas import FILE_COLUMNS
from tests.support import (
    to_multiset,
    make_export,
    make_roster_export,
    sheet,
    write_rows,
)


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(batch_jobs()) + len(STREAMING_JOBS) and all(
        line.endswith(".") for line in lines
    )


def test_run_saves_result(spark, make_data, tmp_path):
    data_dir = make_data(roster_current=make_roster_export("Ana", "Bo"))
    main(["run", "roster_size", "--data", data_dir, "--save", f"{tmp_path}/size"])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/size")) == to_multiset([(2,)])


def test_year_runs_from_files_and_take_back_imports_edited_sheet(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    output_dir = f"{tmp_path}/out"
    landing_dir.mkdir()
    (tmp_path / "rules.csv").write_text("kind,original,corrected\nextra_member,Ana,\n")
    main(
        [
            "year",
            str(landing_dir),
            "--rules",
            f"{tmp_path}/rules.csv",
            "--output",
            output_dir,
        ]
    )
    assert to_multiset(
        spark.read.csv(f"{output_dir}/engagement_final", header=True).select(
            "is_engagement"
        )
    ) == to_multiset([["false"]])
    (landing_dir / "sheet.csv").write_text(
        ",".join(FILE_COLUMNS["edited_engagements"]) + "\n,,Ana,,,talk\n"
    )
    main(
        [
            "take-back",
            str(landing_dir),
            "--data",
            f"{output_dir}/tables",
            "--output",
            f"{tmp_path}/back",
        ]
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/back/final").select("engagement_type")
    ) == to_multiset([["talk"]])


def test_watch_processes_inbox(spark, make_data, tmp_path, capsys):
    rows = make_export("username followers", ("ana", "12"))
    write_rows(
        f"{tmp_path}/inbox/social_accounts.parquet/1.parquet", "social_accounts", rows
    )
    path_args = [
        "--data",
        make_data(),
        "--inbox",
        f"{tmp_path}/inbox",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["watch", "social_latest", *path_args])
    assert "ana" in capsys.readouterr().out
