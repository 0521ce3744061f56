"""Command-line interface: one subcommand per job, plus ``check`` to validate a built warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stintworks.jobs import (
    evaluation,
    ingestion,
    live,
    models,
    reports,
    training,
    warehouse,
)
from stintworks.session import build_session
from stintworks.sources.workspace import Workspace
from stintworks.streaming.topics import FolderTopic, KafkaTopic, Topic

_JOB_MODULES = (ingestion, models, warehouse, reports, training, evaluation, live)


def parse_topic(text: str) -> Topic:
    """Parse ``kafka://host:port/name`` as a Kafka topic and anything else as a directory path."""
    if text.startswith("kafka://"):
        servers, _, name = text.removeprefix("kafka://").partition("/")
        if not (servers and name):
            raise argparse.ArgumentTypeError("expected kafka://host:port/name")
        return KafkaTopic(servers, name)
    return FolderTopic(text)


# argparse settings by job parameter name. Each job exposes only the options in its signature.
_OPTIONS = {
    "output_dir": {"help": "where outputs are kept (default: a new scratch folder)"},
    "seasons": {
        "type": int,
        "nargs": "+",
        "metavar": "YEAR",
        "help": "the seasons to read",
    },
    "before": {"type": int, "metavar": "YEAR", "help": "the first season to leave out"},
    "resume": {
        "action": "store_true",
        "help": "skip seasons that are already finished",
    },
    "drivers": {"nargs": "+", "metavar": "CODE", "help": "only these drivers"},
    "pit_only": {
        "action": argparse.BooleanOptionalAction,
        "help": "only pit-entry laps",
    },
    "after": {"type": int, "metavar": "YEAR", "help": "the last season to leave out"},
    "driver_incidents": {
        "nargs": "+",
        "metavar": "REASON",
        "help": "reasons that aren't failures",
    },
    "skip_unreadable": {
        "action": "store_true",
        "help": "leave out and list unreadable files",
    },
    "trial_budget": {"type": int, "metavar": "N", "help": "how many settings to try"},
    "min_laps": {"type": int, "metavar": "N", "help": "leave out cars with fewer laps"},
    "topic": {"type": parse_topic, "help": "a folder, or kafka://host:port/name"},
    "follow": {"action": "store_true", "help": "keep waiting for new messages"},
    "starter_models": {
        "action": "store_true",
        "default": False,
        "help": "score with untuned linear models where none has been trained",
    },
}


def discover_jobs() -> dict[str, Callable[..., DataFrame | None]]:
    """Return the job modules' public functions that match the job signature, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(inspect.signature(function))
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stintworks").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))

    if command == "check":
        workspace = Workspace(spark, options["output_dir"])
        report, passed = warehouse.check_models(
            warehouse.Warehouse(workspace).publish(), workspace
        )
        report.show(num_rows, truncate=False)
        return 0 if passed else 1

    save_path = options.pop("save_as")
    result = discover_jobs()[command](spark, **options)
    if result is not None:
        if save_path:
            result.write.parquet(save_path)
            result = spark.read.parquet(save_path)
        result.show(num_rows, truncate=False)
    return 0


def _is_job(signature: inspect.Signature) -> bool:
    has_job_params = list(signature.parameters)[:2] == ["spark", "source_dir"]
    return has_job_params and signature.return_annotation in (DataFrame, None)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master (default: as given to spark-submit)"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="stintworks", description="Motor-racing analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    summary = "Check a built warehouse; the exit status is 1 if any check fails."
    check = subparsers.add_parser(
        "check", parents=[common], help=summary, description=summary
    )
    check.add_argument("output_dir", help="the folder that build_warehouse wrote to")

    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        job_parser.add_argument("source_dir", help="the folder of source exports")
        job_parser.add_argument(
            "--save-as", metavar="PATH", help="a new folder for the result"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                job_parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    **{"default": argparse.SUPPRESS, **_OPTIONS[parameter.name]},
                )
    return parser
