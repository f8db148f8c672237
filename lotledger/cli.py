"""Command-line interface for running a job directly or through spark-submit."""

import argparse
import ast
import inspect
import os
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from lotledger import plans, streaming
from lotledger.session import build_session
from lotledger.sources.catalog import Database
from lotledger.sources.stored import replace_table

# Read credentials from the environment so they don't appear in process lists.
CREDENTIAL_ENV_VARS = {
    "user": "LOTLEDGER_JDBC_USER",
    "password": "LOTLEDGER_JDBC_PASSWORD",
}


def find_jobs(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``modules`` by name. Defaults to all plan and streaming modules."""
    modules = modules or [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    members = (member for module in modules for member in vars(module).items())
    return {name: job for name, job in members if plans.is_job(job)}


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Run one job and show the first rows of its result."""
    jobs = find_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    signature = inspect.signature(job)

    options = dict(args.set)
    if args.output:
        if "output_dir" not in signature.parameters:
            parser.error(
                f"{args.job} writes no tables to --output; --result stores its rows"
            )
        options["output_dir"] = args.output
    if args.jdbc_url:
        credentials = {
            key: os.environ.get(env_var) for key, env_var in CREDENTIAL_ENV_VARS.items()
        }
        options["database"] = Database(
            args.jdbc_url, {k: v for k, v in credentials.items() if v}
        )
    unknown_options = sorted(set(options) - set(list(signature.parameters)[2:]))
    if unknown_options:
        parser.error(f"{args.job} has no option {', '.join(unknown_options)}")

    result_df = job(build_session(args.master), args.data, **options)
    if args.result:
        result_df = replace_table(result_df, args.result)
    result_df.show(args.show, truncate=40)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
    }
    help_entries = (f"  {name}\n      {summary}" for name, summary in summaries.items())
    parser = argparse.ArgumentParser(
        prog="lotledger",
        description="Run a job on Spark.",
        epilog="jobs:\n" + "\n".join(help_entries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output", help="folder for the tables of a job that writes any"
    )
    parser.add_argument(
        "--result", help="path of a table to store the returned rows in"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--jdbc-url", help="SQL database to load, for staging_replace")
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword argument of the job, such as year=2023",
    )
    return parser


def _option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, reading the value as a Python literal and falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value
