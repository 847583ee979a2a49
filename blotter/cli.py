"""Command-line interface: `python -m blotter JOB DATA_DIR [options]`. Job parameters are exposed as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException

from blotter.errors import BlotterError
from blotter.jobs import JOBS
from blotter.session import build_session
from blotter.streaming.runner import StreamOptions

logger = logging.getLogger("blotter")


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one job and return the exit status."""
    args = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    job_name, master, n_rows, result_dir = (
        args.pop(name) for name in ("job", "master", "show", "result_dir")
    )
    stream_fields = [
        field.name for field in dataclasses.fields(StreamOptions) if field.name in args
    ]
    if stream_fields:
        args["options"] = StreamOptions(
            **{name: args.pop(name) for name in stream_fields}
        )

    spark = build_session(master)
    try:
        result = jobs[job_name](spark, **args)
    except (BlotterError, AnalysisException) as error:
        logger.error("%s", error)
        return 1
    if result_dir:
        result.write.parquet(result_dir)
        result = spark.read.parquet(result_dir)
    result.show(n_rows, truncate=40)
    return 0


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter", description="Run one Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        command.add_argument(
            "--result-dir",
            help="a new folder to which the whole result is written as Parquet",
        )
        for option, default in _get_job_defaults(job).items():
            kwargs = {"type": str if default is None else type(default)}
            if isinstance(default, bool):
                kwargs = {"action": argparse.BooleanOptionalAction}
            command.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                help=f"default: {default}",
                **kwargs,
            )
    return parser


def _get_job_defaults(job: Callable) -> dict:
    """Return the job's parameter defaults, with stream options flattened into individual entries."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    options = defaults.pop("options", None)
    return defaults | (dataclasses.asdict(options) if options else {})
