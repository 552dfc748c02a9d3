"""Command-line interface: `python -m kithgraph JOB --data FOLDER --output FOLDER [options]`.

Each job is a subcommand, and its keyword-only parameters are the options. Ages are computed as of
the run date, unless `--as-of` overrides it.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from enum import StrEnum
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators.pairs import Pairs
from kithgraph.plans import (
    audits,
    demographics,
    estimates,
    loading,
    models,
    reports,
    requests,
    stages,
    structure,
    ties,
    upkeep,
)
from kithgraph.session import build_session
from kithgraph.sources.dataset import LOADED_TABLE_NAMES, SCHEMAS, get_input_paths
from kithgraph.storage.outputs import write_table
from kithgraph.streaming import activity, friendships
from kithgraph.streaming.runner import Pace

JOB_MODULES = (
    reports,
    loading,
    audits,
    requests,
    demographics,
    upkeep,
    ties,
    structure,
    estimates,
    models,
    friendships,
    activity,
    stages,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def day(text: str) -> date:
    """Parse an ISO date, or `today` as the current UTC date."""
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def pair(text: str) -> tuple[int, int]:
    """Parse two comma-separated user ids."""
    user_a, user_b = text.split(",")
    return int(user_a), int(user_b)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kithgraph", description="Social-network jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        help_text = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=help_text.splitlines()[0],
            description=help_text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--output", help="folder to write to; without it, print a preview"
        )
        subparser.add_argument(
            "--verbose", action="store_true", help="log steps and hot keys"
        )
        for param in _keyword_only_params(job):
            _add_option(subparser, param)
        inputs = subparser.add_argument_group(
            "inputs", "A job needs only the inputs that it reads."
        )
        inputs.add_argument(
            "--data", metavar="FOLDER", help="folder of INPUT.parquet tables"
        )
        for table in SCHEMAS:
            inputs.add_argument(_flag_name(table), metavar="PATH")
        for raw_input, table in LOADED_TABLE_NAMES.items():
            help_text = f"a loader's table, to read in place of {_flag_name(raw_input)}"
            inputs.add_argument(_flag_name(table), metavar="PATH", help=help_text)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    if args["verbose"]:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("kithgraph").setLevel(logging.INFO)
    job = discover_jobs()[args["job"]]
    output = args["output"]
    paths = get_input_paths(args["data"]) if args["data"] else {}
    paths |= {
        table: args[table]
        for table in [*SCHEMAS, *LOADED_TABLE_NAMES.values()]
        if args[table]
    }
    args["pace"] = Pace(args.get("files_per_batch"), args.get("every"))
    options = {param.name: args[param.name] for param in _keyword_only_params(job)}
    job_writes_output = "output" in inspect.signature(job).parameters
    if job_writes_output:
        options["output"] = output

    result = job(spark or build_session(f"kithgraph {args['job']}"), paths, **options)
    if not output:
        result.show(truncate=120)
    elif not job_writes_output:
        write_table(result, output)


def _flag_name(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _keyword_only_params(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = param.annotation
    if param_type is Pace:
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that have landed"
        )
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        return
    if param_type == Pairs:
        kwargs = {"type": pair, "nargs": "+", "metavar": "A,B"}
    elif param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif param_type is date:
        kwargs = {"type": day, "metavar": "YYYY-MM-DD|today"}
    elif inspect.isclass(param_type) and issubclass(param_type, StrEnum):
        kwargs = {"type": param_type, "choices": list(param_type)}
    else:
        kwargs = {"type": next(iter(get_args(param_type)), param_type)}
    default = "today" if param.name == "as_of" else param.default
    parser.add_argument(
        _flag_name(param.name), default=default, help="default: %(default)s", **kwargs
    )
