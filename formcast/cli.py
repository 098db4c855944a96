"""Command-line interface to list jobs, run a job, or run one stage of the season forecast."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import is_dataclass, replace

from formcast.catalog import JOBS
from formcast.models.ensemble import EnsembleSettings
from formcast.plans.season import STAGES, SeasonRun
from formcast.schema import INGESTED_SEASONS
from formcast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formcast").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "stage":
        settings = _apply_override(EnsembleSettings(), args.settings)
        SeasonRun(
            build_session(),
            args.data_dir,
            args.out_dir,
            args.seasons,
            settings,
            args.strict,
        ).run(args.stage)
    else:
        job = JOBS[args.job]
        overrides = dict(args.options)
        defaults = job.__kwdefaults__ or {}
        if not overrides.keys() <= defaults.keys():
            parser.error(
                f"{args.job} takes these options: {', '.join(defaults) or 'none'}"
            )
        options = {
            name: _apply_override(defaults[name], value)
            for name, value in overrides.items()
        }
        result = job(build_session(), args.data_dir, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="formcast", description="Form-based forecasts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run a job and show or save its result")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="name=value",
        help="such as season=2024",
    )
    run.add_argument(
        "--save", metavar="path", help="write the result to this new Parquet folder"
    )

    stage = subparsers.add_parser(
        "stage", help="run one stage of season_forecast_end_to_end"
    )
    stage.add_argument("stage", choices=STAGES)
    stage.add_argument("data_dir", help="folder of the input tables")
    stage.add_argument("out_dir", help="folder that holds the output of all stages")
    stage.add_argument("--seasons", type=int, nargs="+", default=INGESTED_SEASONS)
    stage.add_argument(
        "--settings",
        type=json.loads,
        default={},
        help="changes to the model settings, as JSON",
    )
    stage.add_argument(
        "--strict",
        action="store_true",
        help="fail if a bracket's entrant has no snapshot",
    )
    return parser


def _apply_override(default: object, value: object) -> object:
    """Override a default value. For a dataclass, recursively replace only the fields given in `value`."""
    if is_dataclass(default):
        return replace(
            default,
            **{
                name: _apply_override(getattr(default, name), item)
                for name, item in value.items()
            },
        )
    return value


def _parse_option(text: str) -> tuple[str, object]:
    """Parse name=value, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", maxsplit=1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
