"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from shelfwright.jobs import JOBS
from shelfwright.session import start_session
from shelfwright.settings import DEFAULTS, Settings

logger = logging.getLogger(__name__)

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Jobs = JOBS,
) -> None:
    """Run one job, then show its result or write it to a new directory."""
    parser = _parser(jobs)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result_dir")
    spark_conf = dict(pair.partition("=")[::2] for pair in options.pop("conf"))
    if "settings" in options:
        try:
            options["settings"] = _load_settings(
                options["settings"], options.pop("origin"), options.pop("default_cap")
            )
        except (OSError, ValueError) as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    start_time = time.monotonic()
    job_kwargs = {
        option: None if value == [] else value for option, value in options.items()
    }
    result = jobs[job_name](
        spark or start_session(f"shelfwright {job_name}", spark_conf), **job_kwargs
    )
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=False)
    logger.info("%s finished in %.1f s", job_name, time.monotonic() - start_time)


def _parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwright", description="Run one job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_job_argument(subparser, parameter)
        subparser.add_argument(
            "--result-dir",
            help="a new folder for the result as Parquet; otherwise its start is shown",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is Settings:
        parser.add_argument(flag, metavar="FILE", help="a JSON file of settings")
        parser.add_argument("--origin", help="the shop's scheme and host")
        parser.add_argument(
            "--default-cap", type=int, help="new products per run and category"
        )
    elif parameter.name in ("input_dir", "output_dir"):
        parser.add_argument(flag, required=True)
    elif parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        type_args = get_args(parameter.annotation)
        is_optional = type(None) in type_args
        arg_type = type_args[0] if is_optional else parameter.annotation
        nargs = None
        if get_origin(arg_type) is Sequence:
            # An optional list passed with no values is treated as None.
            arg_type = get_args(arg_type)[0]
            nargs = "*" if is_optional else "+"
        parser.add_argument(
            flag,
            type=arg_type,
            nargs=nargs,
            default=parameter.default,
            help="default: %(default)s",
        )


def _load_settings(
    path: str | None, origin: str | None, default_cap: int | None
) -> Settings:
    overrides = {"origin": origin, "default_cap": default_cap}
    provided_overrides = {
        name: value for name, value in overrides.items() if value is not None
    }
    return replace(Settings.from_file(path) if path else DEFAULTS, **provided_overrides)
