"""Command-line interface. Run ``python -m clipledger <command>`` or pass the same arguments via ``spark-submit``."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date

from clipledger import plans
from clipledger.commands import COMMANDS, INCREMENTAL_TABLES, STREAMS
from clipledger.jobs.full_run import StepFailedError
from clipledger.operators.ordering import REPORT_LENGTH
from clipledger.session import build_session

# Maps each command parameter to its CLI flag and argparse options. Parameters without a default are required.
COMMAND_ARGUMENTS = {
    "query": (
        "query",
        {"choices": plans.__all__, "metavar": "QUERY", "help": "one of: %(choices)s"},
    ),
    "stream": ("stream", {"choices": list(STREAMS)}),
    "keeper": (
        "keeper",
        {
            "choices": list(INCREMENTAL_TABLES),
            "metavar": "KEEPER",
            "help": "one of: %(choices)s",
        },
    ),
    "kept_dir": (
        "--from",
        {"help": "folder in which that command or stream keeps the table"},
    ),
    "online_paths": (
        "--online",
        {"nargs": "+", "help": "raw online files or folders, plain or gzip"},
    ),
    "ledger_paths": (
        "--ledger",
        {"nargs": "+", "help": "in-store CSV files or folders, plain or gzip"},
    ),
    "receipt_paths": (
        "--receipts",
        {"nargs": "+", "help": "CSV files or folders with the receipts to score"},
    ),
    "data_dir": ("--data", {"help": "folder of Parquet tables"}),
    "output_dir": ("--output", {"help": "folder under which the results are kept"}),
    "model_dir": ("--model", {"help": "folder of the saved model"}),
    "table": ("--table", {"help": "name of the table"}),
    "month": ("--month", {"help": "replace only this month, yyyy-MM"}),
    "cutoff": (
        "--cutoff",
        {
            "type": date.fromisoformat,
            "help": "train on earlier receipts (default: %(default)s)",
        },
    ),
    "buckets": (
        "--buckets",
        {"type": int, "help": "number of hashed id features (default: %(default)s)"},
    ),
    "penalty": (
        "--penalty",
        {"type": float, "help": "strength of the L2 penalty (default: %(default)s)"},
    ),
    "memory": (
        "--memory",
        {
            "type": float,
            "help": "share of earlier evidence kept per batch (default: %(default)s)",
        },
    ),
    "multiline": (
        "--multiline",
        {"action": "store_true", "help": "quoted CSV values may hold line breaks"},
    ),
    "ignore_headers": (
        "--ignore-headers",
        {"action": "store_true", "help": "accept a header in another order"},
    ),
    "inbox": ("--inbox", {"help": "folder in which files arrive"}),
    "reports_inbox": (
        "--reports-inbox",
        {"help": "folder in which late reports arrive"},
    ),
    "file_format": (
        "--format",
        {
            "choices": ["csv", "parquet"],
            "help": "format of in-store files (default: csv)",
        },
    ),
    "every": (
        "--every",
        {
            "help": "keep running at this interval, such as '5 minutes', instead of stopping"
        },
    ),
    "batch_bytes": (
        "--batch-bytes",
        {"type": int, "help": "most input to take into one batch"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="clipledger", description="Analytics for retail coupon ledgers."
    )
    parser.add_argument(
        "--hive", action="store_true", help="keep catalog tables in the Hive metastore"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            flag, options = COMMAND_ARGUMENTS[parameter.name]
            if flag.startswith("--"):
                required = parameter.default is parameter.empty
                options = options | {
                    "dest": parameter.name,
                    "required": required,
                    "default": parameter.default,
                }
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its output paths, report previews and metrics, and return the exit code."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    spark = build_session(f"clipledger {command}", hive=arguments.pop("hive"))
    try:
        result = COMMANDS[command](spark, **arguments)
    except StepFailedError as error:
        print(error, file=sys.stderr)
        return 1
    for name, output in result.outputs.items():
        print(f"{name}: {output.path}")
        if output.path.endswith(".txt"):
            for (line,) in output.records.take(REPORT_LENGTH):
                print(f"    {line}")
    for name, value in result.metrics.items():
        print(
            f"{name}: {value:.6f}" if isinstance(value, float) else f"{name}: {value}"
        )
    return 0
