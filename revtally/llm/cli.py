"""Run a corpus job from the command line."""

import argparse
from collections.abc import Sequence

from revtally.llm import jobs
from revtally.plans.catalog import get_module_jobs, summary
from revtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet. The output directory must not already exist."""
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_module_jobs(jobs).items():
        job_parser = subparsers.add_parser(name, help=summary(job))
        job_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
        job_parser.add_argument(
            "--master", help="the Spark master; spark-submit's by default"
        )
        job_parser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    arguments.job(build_session(arguments.master), arguments.data).write.parquet(
        arguments.out
    )
