"""Command-line interface: ``linepulse JOB --input DIR --output DIR [options]``.

Every public function in the plan and streaming modules that takes ``(spark, data_dir)`` is exposed as a subcommand,
with its keyword-only parameters as options.
"""

import argparse
import dataclasses
import inspect
import logging
import re
import types
import typing
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from linepulse.families import FAMILIES, Family
from linepulse.plans import (
    diagnosis,
    evaluation,
    fleet,
    gateways,
    ingest,
    learning,
    lifecycle,
    lines,
    monitoring,
    profiles,
    serving,
    snapshots,
    training,
    trends,
    workflow,
    workflow_results,
)
from linepulse.session import log, start_session
from linepulse.sources.formats import write_csv, write_parquet, write_records
from linepulse.streaming import readings, scores, triggers, uploads

Job = Callable[..., DataFrame]

BATCH_MODULES = (
    ingest,
    snapshots,
    training,
    evaluation,
    serving,
    diagnosis,
    fleet,
    trends,
    workflow,
    workflow_results,
    lifecycle,
    monitoring,
    profiles,
    lines,
    gateways,
    learning,
)
STREAM_MODULES = (uploads, readings, scores, triggers)
WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_records}
TIME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
OPTION_HELP = {
    "batch": "the delivery's number, which must rise from one delivery to the next",
    "batches": "how many batches the first load takes",
    "bytes_per_batch": "the most input that one micro-batch reads",
    "cooldown": "the least time between two launches, such as 30m",
    "family": "fibre or copper",
    "follow": "keep looking for new files instead of stopping after those present",
    "index_dir": "the output folder of cause_index_build, to search instead of the catalog",
    "interval": "the time between two refreshes, such as 30s",
    "lateness": "how late a record may be, such as 7d; bounds the state of streams that remember records",
    "length": "the number of devices on each list",
    "margin": "by how much a challenger's accuracy must exceed the champion's",
    "model": "the language model's client, as package.module:function",
    "model_dir": "the output folder of the jobs whose models or metrics are to be used",
    "rebuild": "first rebuild the stored table that the job reads",
    "refreshes": "how many refreshes to run; 0 for no end",
    "resume": "go on with the last run instead of beginning a new one",
    "retrain": "first train a new model instead of taking the saved one",
    "rules_file": "a JSON file of causes and their indicators, such as import_knowledge_base writes",
    "schedule": "the time without a launch after which one is due, such as 6h",
    "strict": "end in failure when a gate, a stage or a source fails",
    "target_recall": "the share of true neighbours at which the search stops",
    "vendors": "the vendors to compare",
}


def discover_jobs() -> dict[str, Job]:
    """Return all job and report functions, keyed by name."""

    def is_job(func: Job) -> bool:
        positional = (
            param
            for param in inspect.signature(func).parameters.values()
            if param.kind < param.KEYWORD_ONLY
        )
        return [param.name for param in positional if param.default is param.empty] == [
            "spark",
            "data_dir",
        ]

    return {
        name: value
        for module in (*BATCH_MODULES, *STREAM_MODULES)
        for name, value in vars(module).items()
        if inspect.isfunction(value) and not name.startswith("_") and is_job(value)
    }


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``15m``, ``6h`` or ``7d``."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{TIME_UNITS[match[2]]: float(match[1])})


def family(name: str) -> Family:
    """Look up a device family by name."""
    return FAMILIES[[candidate.name for candidate in FAMILIES].index(name)]


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    option_type: typing.Any,
    default: typing.Any,
) -> None:
    if isinstance(option_type, types.UnionType):
        option_type = typing.get_args(option_type)[0]
    if option_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(option_type) is Sequence:
        kwargs = {"nargs": "+"}
    else:
        kwargs = {
            "type": {timedelta: duration, Family: family}.get(option_type, option_type)
        }
    if default is inspect.Parameter.empty:
        default = None
        kwargs = kwargs | {"required": True}
    help_text = OPTION_HELP[name] + (
        "" if default is None else f" (default: {getattr(default, 'name', default)})"
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="linepulse",
        description="Analytics for fleets of fibre and copper gateways.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for results, models and state"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="also print so many rows of the result",
        )
        if "output_dir" not in inspect.signature(job).parameters:
            subparser.add_argument(
                "--format", choices=WRITERS, default="parquet", help="default: parquet"
            )
        for param in _get_job_parameters(job):
            if _is_option_group(param):
                for field in dataclasses.fields(param.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                # Default to strict mode because schedulers detect failed quality gates and stages by exit code.
                _add_option(
                    subparser,
                    param.name,
                    param.annotation,
                    param.name == "strict" or param.default,
                )
    return parser


def _is_option_group(param: inspect.Parameter) -> bool:
    return dataclasses.is_dataclass(param.default) and not isinstance(
        param.default, Family
    )


def _resolve_option_value(
    param: inspect.Parameter, args: argparse.Namespace
) -> typing.Any:
    if _is_option_group(param):
        return type(param.default)(
            **{
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(param.default)
            }
        )
    return getattr(args, param.name)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code. Reports don't write their own output and are saved to ``<output>/<job>``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    job = discover_jobs()[args.job]
    job_kwargs = {
        param.name: _resolve_option_value(param, args)
        for param in _get_job_parameters(job)
    }
    spark = start_session(f"linepulse {args.job}")
    try:
        if "format" in args:
            result_df = job(spark, args.input, **job_kwargs)
            WRITERS[args.format](result_df, f"{args.output}/{args.job}")
        else:
            result_df = job(spark, args.input, args.output, **job_kwargs)
    except Exception:
        log.exception("%s failed", args.job)
        return 1
    if args.show:
        result_df.show(args.show, truncate=40)
    return 0
