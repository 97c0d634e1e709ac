"""Command-line interface for listing jobs, or running one and saving its result."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import fields, is_dataclass, replace

from meterflow import catalog
from meterflow.operators.leakage import LeakageError
from meterflow.session import build_session
from meterflow.sources.outputs import Output
from meterflow.sources.scratch import scratch_scope
from meterflow.sources.sheets import BadTimestampError
from meterflow.sources.tables import MissingColumnsError

# Errors caused by bad input, reported with a message instead of a traceback.
_INPUT_ERRORS = (
    FileNotFoundError,
    MissingColumnsError,
    BadTimestampError,
    LeakageError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = catalog.discover_jobs()
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    elif args.job not in jobs:
        parser.error(f"there is no job {args.job}; see 'meterflow list'")
    elif args.command == "describe":
        print(inspect.getdoc(jobs[args.job]), end="\n\n")
        for name, default in _get_default_options(jobs[args.job]).items():
            print(f"  {name} = {default!r}")
    else:
        try:
            options = parse_options(jobs[args.job], args.set)
        except ValueError as error:
            parser.error(str(error))
        try:
            _run_job(jobs[args.job], args, options)
        except _INPUT_ERRORS as error:
            parser.exit(1, f"{parser.prog}: {error}\n")


def parse_options(job: catalog.Job, overrides: Sequence[str]) -> dict[str, object]:
    """Parse overrides such as ``year=2024`` or ``detector.window=48`` into job kwargs."""
    defaults, options = _get_default_options(job), {}
    for override in overrides:
        key, separator, text = override.partition("=")
        name, _, field = key.partition(".")
        if not separator or name not in defaults:
            raise ValueError(
                f"can't set {override}; the options are: {', '.join(defaults)}"
            )
        current = options.get(name, defaults[name])
        if not field and not is_dataclass(current):
            options[name] = _value(text, like=current)
        elif is_dataclass(current) and field in {f.name for f in fields(current)}:
            options[name] = replace(
                current, **{field: _value(text, like=getattr(current, field))}
            )
        else:
            raise ValueError(f"can't set {override}; {name} is {current!r}")
    return options


def _run_job(
    job: catalog.Job, args: argparse.Namespace, options: dict[str, object]
) -> None:
    spark = build_session(args.master)
    writes_output = "output" in inspect.signature(job).parameters
    if writes_output:
        options = {**options, "output": args.output}
    with scratch_scope(spark):
        result_df = job(spark, args.data, **options)
        if args.save or not writes_output:
            result_df = Output(spark, args.output).save(
                f"{job.__name__}_result", result_df
            )
        result_df.show(args.show, truncate=False)


def _get_default_options(job: catalog.Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if p.name not in ("spark", "data_dir", "output")
    }


def _value(text: str, like: object) -> object:
    """Parse ``text`` as JSON; return it unchanged if ``like`` is a string or parsing fails."""
    try:
        return text if isinstance(like, str) else json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterflow", description="Smart-meter jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job")
    subparsers.add_parser(
        "describe", help="explain a job and its options"
    ).add_argument("job")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="folder for results, models and checkpoints"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit provides it"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )
    run_parser.add_argument(
        "--save",
        action="store_true",
        help="store the returned rows as JOB_result even if the job writes tables of its own",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="change a job option",
    )
    return parser
