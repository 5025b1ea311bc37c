"""CLI with one subcommand per function in `commands` and one option per parameter."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventpipe.introspection import get_public_functions
from eventpipe.llm import commands
from eventpipe.session import create_job_session


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_dir = options.pop("result_folder", None)
    result = command(create_job_session(command.__name__), **options)
    if output_dir:
        result.write.parquet(output_dir)


def _build_parser() -> argparse.ArgumentParser:
    epilog = commands.__doc__.partition("\n\n")[2].replace("``", "")
    parser = argparse.ArgumentParser(prog="eventpipe.llm", epilog=epilog)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in get_public_functions(commands).items():
        summary = inspect.getdoc(command)
        signature = inspect.signature(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for parameter in list(signature.parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parameter.annotation,
                default=parameter.default,
                required=parameter.default is parameter.empty,
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--out", dest="result_folder", metavar="OUT", required=True
            )
    return parser


if __name__ == "__main__":
    main()
