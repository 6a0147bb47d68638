"""Run subscription-revenue jobs from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Iterator, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revtally.operators.constraints import ConstraintError
from revtally.plans import catalog
from revtally.plans.dataset import Dataset
from revtally.plans.steps import compact_folder
from revtally.plans.views import register_views
from revtally.session import build_session
from revtally.settings import Settings
from revtally.sources.inputs import create_small_dataframe
from revtally.sources.stored import StoredTable


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a table is missing or a load or check fails."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        sys.stdout.write("".join(_format_job_list()))
        return 0
    try:
        job_kwargs = _get_job_kwargs(arguments)
    except ValueError as error:
        parser.error(str(error))
    for option in job_kwargs:
        if arguments.command == "run" and not _job_accepts_parameter(
            arguments.job, option
        ):
            parser.error(f"{arguments.job} takes no {option}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(arguments.master)
    try:
        result = arguments.action(spark, arguments)
    except (ConstraintError, FileNotFoundError) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    result.show(arguments.show, truncate=False)
    return int(arguments.expect_empty and not result.isEmpty())


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    common_parser.add_argument(
        "--master", help="the Spark master; spark-submit's by default"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    common_parser.add_argument(
        "--expect-empty", action="store_true", help="fail if there are any rows"
    )

    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    settings_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    add_setting = settings_parser.add_argument_group("business settings").add_argument
    add_setting(
        "--anchor",
        **date_kwargs,
        help="the day on which the snapshot's customers signed up",
    )
    add_setting(
        "--contract-plans",
        type=_parse_plan_mapping,
        metavar="CONTRACT=PLAN,...",
        help="each one's plan",
    )
    add_setting("--other-plan", metavar="PLAN", help="the plan of all other contracts")
    add_setting(
        "--trailing-months", type=int, metavar="N", help="months of growth to average"
    )
    add_setting("--horizon-months", type=int, metavar="N", help="months to forecast")
    add_setting("--recent-cohorts-from", **date_kwargs, help="the first recent cohort")

    parser = argparse.ArgumentParser(prog="revtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[settings_parser], help="run a job"
    )
    run_parser.add_argument(
        "job", type=_validate_job_name, help="a name from 'revtally list'"
    )
    run_parser.add_argument(
        "--out", help="the folder in which to store the job's tables or result"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining rows"
    )
    run_parser.add_argument(
        "--first-month", **date_kwargs, help="a day in the first month to report"
    )
    run_parser.add_argument(
        "--last-month", **date_kwargs, help="a day in the last month to report"
    )
    run_parser.set_defaults(action=_run_job)

    sql_parser = subparsers.add_parser(
        "sql", parents=[settings_parser], help="query the published views"
    )
    sql_parser.add_argument("query", help="a Spark SQL query")
    sql_parser.set_defaults(action=_run_sql)

    compact_parser = subparsers.add_parser(
        "compact", parents=[common_parser], help="tidy the stored tables"
    )
    compact_parser.set_defaults(action=_compact)
    return parser


def _parse_plan_mapping(pairs: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in pairs.split(","))


def _get_job_kwargs(arguments: argparse.Namespace) -> dict[str, object]:
    """Convert the provided command-line options to job keyword arguments."""
    provided = {
        name: value for name, value in vars(arguments).items() if value is not None
    }
    option_names = [
        name for name in ("strict", "first_month", "last_month") if provided.get(name)
    ]
    job_kwargs = {name: provided[name] for name in option_names}
    if overridden := {field.name for field in fields(Settings)} & set(provided):
        job_kwargs["settings"] = Settings(
            **{name: provided[name] for name in overridden}
        )
    return job_kwargs


def _validate_job_name(name: str) -> str:
    if name not in catalog.get_all_jobs():
        raise argparse.ArgumentTypeError(
            f"there is no job {name!r}; see 'revtally list'"
        )
    return name


def _job_accepts_parameter(job_name: str, parameter: str) -> bool:
    return parameter in inspect.signature(catalog.get_all_jobs()[job_name]).parameters


def _format_job_list() -> Iterator[str]:
    for module in catalog.JOB_MODULES:
        yield f"{catalog.summary(module)}\n"
        for name, job in catalog.get_module_jobs(module).items():
            yield f"  {name:28}{catalog.summary(job)}\n"


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = catalog.get_all_jobs()[arguments.job]
    if _job_accepts_parameter(arguments.job, "out_dir"):
        return job(spark, arguments.data, arguments.out, **_get_job_kwargs(arguments))
    result = job(spark, arguments.data, **_get_job_kwargs(arguments))
    if arguments.out:
        return (
            StoredTable(spark, f"{arguments.out}/reports/{arguments.job}")
            .replace(result)
            .read()
        )
    return result


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    register_views(Dataset(spark, arguments.data, **_get_job_kwargs(arguments)))
    return spark.sql(arguments.query)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    unused_folders = [(folder,) for folder in compact_folder(spark, arguments.data)]
    return create_small_dataframe(spark, unused_folders, "unused_folder string")
