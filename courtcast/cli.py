"""Command-line interface: ``python -m courtcast JOB --data-dir FOLDER``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from courtcast.operators.links import Site
from courtcast.plans import (
    archive,
    backtests,
    cells,
    crawl,
    exports,
    forecasts,
    form,
    pages,
    stages,
    tuning,
)
from courtcast.session import build_session
from courtcast.streaming import games as game_streams
from courtcast.streaming import models as model_streams
from courtcast.streaming import pages as page_streams

_BATCH_MODULES = (
    stages,
    crawl,
    pages,
    cells,
    exports,
    archive,
    form,
    tuning,
    backtests,
    forecasts,
)
_STREAM_MODULES = (page_streams, game_streams, model_streams)

# Job parameter types exposed as CLI options, mapped to their argparse settings.
_OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[float]: {"type": float, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take ``spark`` and ``data_dir`` first, keyed by name."""
    return {
        name: function
        for module in (*_BATCH_MODULES, *_STREAM_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="courtcast", description="Run one Courtcast job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        parameters = list(inspect.signature(job).parameters.values())[2:]
        if _has_site_param(job):
            parameters += inspect.signature(Site).parameters.values()
        for parameter in parameters:
            if parameter.annotation in _OPTION_TYPES:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    default=parameter.default,
                    help="default: %(default)s",
                    **_OPTION_TYPES[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    if _has_site_param(job):
        options["site"] = Site(
            *(options.pop(field.name) for field in dataclasses.fields(Site))
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("courtcast").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def _has_site_param(job: Callable[..., DataFrame]) -> bool:
    return "site" in inspect.signature(job).parameters
