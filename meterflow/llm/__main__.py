"""Run a corpus job from the command line and store its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from meterflow.llm.jobs import JOBS
from meterflow.session import build_session
from meterflow.sources.outputs import Output
from meterflow.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job."""
    parser = argparse.ArgumentParser(
        prog="python -m meterflow.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="the result goes to OUTPUT/JOB"
        )
        job_parser.add_argument(
            "--master", help="Spark master, unless spark-submit provides it"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with scratch_scope(spark):
        result_df = args.job(spark, args.data)
        Output(spark, args.output).save(args.job.__name__, result_df).show()


if __name__ == "__main__":
    main()
