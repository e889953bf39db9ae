"""Run one corpus job on a data folder and save its result as a new Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from musterbook.llm.jobs import JOBS
from musterbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m musterbook.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data", help="the folder that holds documents.parquet and the other tables"
        )
        subparser.add_argument("output", help="where the result is written")
    options = parser.parse_args(argv)
    options.job(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
