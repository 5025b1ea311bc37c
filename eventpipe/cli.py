"""CLI with one subcommand per function in `commands` and one option per parameter."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from eventpipe import commands
from eventpipe.introspection import get_public_functions
from eventpipe.queries.catalog import get_named_queries
from eventpipe.session import create_job_session
from eventpipe.sources import addresses
from eventpipe.streaming.runner import StreamRun


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_OPTIONS = {
    "requests": {"help": "table of posted requests"},
    "raw": {"help": "table of raw records"},
    "rejected": {"help": "table for the input that is set aside"},
    "topic": {"help": "the topic"},
    "archive": {"help": "the archive"},
    "serving": {"help": "the serving table"},
    "speed": {"help": "the speed table"},
    "table": {"help": "table for the job's output"},
    "target": {"help": "folder that the job maintains"},
    "journal": {"help": "folder for a safety copy; give the same one when retrying"},
    "day": {"help": "UTC date, as YYYY-MM-DD", "type": date.fromisoformat},
    "start": {"help": "UTC time, as YYYY-MM-DDTHH:MM", "type": instant},
    "words": {"help": "words to search for, in any case", "nargs": "+"},
    "images": {"help": "addresses of the withdrawn images", "nargs": "+"},
    "compress": {"help": "write gzip files", "action": "store_true"},
    "true_counts": {
        "help": "hold true, 64-bit follower counts",
        "action": "store_true",
    },
    "feature": {"help": "what to keep up to date", "choices": list(commands.FEATURES)},
    "statement": {"help": "a Spark SQL query"},
    "name": {
        "help": "one of %(choices)s",
        "choices": list(get_named_queries()),
        "metavar": "NAME",
    },
    "data": {"help": "folder of the dataset"},
    "checkpoint": {
        "help": "folder for the stream's progress; give the same one when restarting"
    },
    "every": {
        "help": "keep running, with a micro-batch this often, such as '30 seconds'"
    },
    "out": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("eventpipe").setLevel(logging.INFO)

    command = options.pop("command")
    output_dir = options.pop("out", None)
    if "every" in options:
        options["run"] = StreamRun(options.pop("checkpoint"), options.pop("every"))
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = create_job_session(command.__name__)
    result = command(**options)
    if output_dir:
        result.write.parquet(output_dir)
    elif result is not None:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventpipe",
        epilog=addresses.__doc__.partition("\n\n")[2].replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in get_public_functions(commands).items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option, required in _get_command_options(
            inspect.signature(command)
        ).items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(flag, required=required, **_OPTIONS[option])
    return parser


def _get_command_options(signature: inspect.Signature) -> dict[str, bool]:
    """Map each of a command's option names to whether it is required."""
    options = {}
    for name, parameter in signature.parameters.items():
        if parameter.annotation is StreamRun:
            options |= {"checkpoint": True, "every": False}
        elif name != "spark":
            options[name] = parameter.default is parameter.empty
    if signature.return_annotation is DataFrame:
        options["out"] = False
    return options
