"""Run the library's jobs from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from musterbook import plans
from musterbook.errors import MusterbookError
from musterbook.plans.annual import run_year_from_files
from musterbook.plans.engagements.from_csv import combine_csv_reports
from musterbook.plans.merges.late_uploads import RunningYear
from musterbook.plans.uploads.conversion import convert_drop_folders
from musterbook.plans.uploads.ingest import final_from_sheets, ingest
from musterbook.session import build_session
from musterbook.sources.csv_tables import write_numbered_file
from musterbook.sources.reports import Reports
from musterbook.sources.rules import read_rule_sheet
from musterbook.streaming import backfill
from musterbook.streaming.attendance import EngagementFeed, WeeklyMatchRate
from musterbook.streaming.petitions import PetitionSignatures
from musterbook.streaming.social import LatestSocialFigures
from musterbook.streaming.uploads import CurrentExports

STREAMING_JOBS = {
    "raw_exports": CurrentExports,
    "engagement_feed": EngagementFeed,
    "weekly_match_rate": WeeklyMatchRate,
    "petition_signatures": PetitionSignatures,
    "social_latest": LatestSocialFigures,
}


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public ``plans`` and ``streaming.backfill`` functions taking ``(spark, data_dir)``, keyed by name."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = [
        *(importlib.import_module(module.name) for module in module_infos),
        backfill,
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments, run the command and show the first rows of the result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for command, jobs in (("run", batch_jobs()), ("watch", STREAMING_JOBS)):
            for name, job in jobs.items():
                print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        options.action(spark, options).show(options.show)
    except (MusterbookError, AnalysisException, OSError) as error:
        raise SystemExit(f"error: {error}") from error


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = batch_jobs()[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, options.data, options.output)
        if accepts_output_dir
        else job(spark, options.data)
    )
    if options.save:
        result_df.write.parquet(options.save)
        result_df = spark.read.parquet(options.save)
    if options.sheet:
        write_numbered_file(result_df, options.sheet)
    return result_df


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = STREAMING_JOBS[options.job](Reports.open(spark, options.data), options.output)
    job.watch(options.inbox, options.every)
    return job.result()


def _convert(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    reports = Reports.of_rules(read_rule_sheet(spark, options.rules))
    return convert_drop_folders(reports, options.folders, options.output)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return ingest(
        Reports.of_rules(read_rule_sheet(spark, options.rules)),
        options.folders,
        options.output,
    )


def _year(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_year_from_files(
        options.folders, read_rule_sheet(spark, options.rules), options.output
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    reports = Reports.of_rules(read_rule_sheet(spark, options.rules))
    return RunningYear(reports, options.output).catch_up(
        options.folders, options.withdraw_deleted
    )


def _take_back(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return final_from_sheets(
        Reports.open(spark, options.data), options.folders, options.output
    )


def _from_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return combine_csv_reports(
        Reports.open(spark, options.data), options.folders, options.output
    )


def _folder(text: str) -> str:
    return text.rstrip("/")


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="musterbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--output",
            type=_folder,
            required=name != "run",
            help="where the job writes",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        return subparser

    run_parser = add_command("run", _run, "run a batch job")
    run_parser.add_argument("job", choices=batch_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="also write the job's result as a new Parquet table",
    )
    run_parser.add_argument(
        "--sheet",
        metavar="FILE",
        help="also write the job's result as one new, numbered CSV file",
    )
    watch_parser = add_command("watch", _watch, "run a streaming job on an inbox")
    watch_parser.add_argument("job", choices=STREAMING_JOBS)
    watch_parser.add_argument(
        "--inbox",
        required=True,
        help="a folder laid out like --data, into which files arrive",
    )
    watch_parser.add_argument(
        "--every", help='keep running at this interval, such as "10 minutes"'
    )
    update_parser = add_command(
        "update",
        _update,
        "bring the stored roster and combined table up to date with new uploads",
    )
    update_parser.add_argument(
        "--withdraw-deleted",
        action="store_true",
        help="take back the rows of files that are gone",
    )
    for upload_parser in (
        add_command(
            "convert",
            _convert,
            "turn nested folders of uploads into clean CSV files under their agreed names",
        ),
        add_command(
            "ingest", _ingest, "turn nested folders of uploads into report tables"
        ),
        add_command(
            "year",
            _year,
            "go from folders of uploads to all yearly outputs; rerun to resume",
        ),
        update_parser,
    ):
        upload_parser.add_argument(
            "folders",
            type=_folder,
            help="the folder that holds the chapters' drop folders",
        )
        upload_parser.add_argument(
            "--rules", required=True, help="the CSV file of hand-kept rules"
        )
    review_parser = add_command(
        "take-back", _take_back, "build the final table from the edited review sheets"
    )
    review_parser.add_argument(
        "folders", type=_folder, help="the folder that holds the edited sheets"
    )
    csv_parser = add_command(
        "from-csv",
        _from_csv,
        "build the combined table from folders of clean CSV reports",
    )
    csv_parser.add_argument(
        "folders", help="the folder that holds <report>/<file_id>.csv"
    )
    for table_parser in (run_parser, watch_parser, review_parser, csv_parser):
        table_parser.add_argument(
            "--data", required=True, help="the folder of report tables and rules"
        )
    return parser
