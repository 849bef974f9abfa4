"""Command-line interface: ``python -m pageloom <job> --data-dir <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pageloom.jobs import get_all_jobs
from pageloom.session import build_session
from pageloom.sources.json_lines import write_json_lines


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="pageloom")
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--save", help="a new folder for the result; without, some is shown"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "json"], default="parquet"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            # A template is a Python object, so it cannot be passed on the command line.
            if param.name != "template":
                flag = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(flag, **_settings(param.default))
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job from ``jobs``, which defaults to the workbook jobs."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, path, file_format = (options.pop(name) for name in ("job", "save", "format"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pageloom").setLevel(logging.INFO)

    result_df = job(build_session(), **options)
    if path is None:
        result_df.show()
    elif file_format == "json":
        write_json_lines(result_df, path)
    else:
        result_df.write.parquet(path)


def _settings(default: object) -> dict:
    """Infer an option's ``add_argument`` keyword arguments from the type of its default."""
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, "default": default}
    if isinstance(default, tuple):
        return {"nargs": "+", "default": default}
    return {"type": str if default is None else type(default), "default": default}
