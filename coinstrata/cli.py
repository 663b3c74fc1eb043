"""The command line: one command per job, for a scheduler or an operator to call.

A command prints one line of JSON that says what it wrote and where; logs go to standard error. The
exit status is 0 for success, 1 for failure and 2 for wrong usage.
"""

import dataclasses
import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from coinstrata import commands
from coinstrata.bronze.storage import TARGET_FILE_BYTES
from coinstrata.catalog import QUERIES, QUERY_OPTIONS, STREAMS
from coinstrata.session import build_session
from coinstrata.silver.clustering import ROWS_PER_FILE
from coinstrata.sources.inputs import FILES_PER_BATCH

logger = logging.getLogger("coinstrata")


def _day(text: str) -> date:
    try:
        return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)
    except ValueError:
        raise ArgumentTypeError(f"{text!r} is neither YYYY-MM-DD nor 'today'") from None


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _lake(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, help="root folder or URI of the lake's tables"
    )
    parser.add_argument(
        "--database", help="keep the lake's tables declared in this database"
    )


def _into(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--into", required=True, help="root of the lake that gets the new table"
    )


def _bronze(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--bronze", help="raw snapshots to read instead of the lake's own"
    )


def _dates(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date",
        type=_day,
        action="append",
        help="only this UTC day, or 'today'; repeatable",
    )


def _strict(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail if any input is refused, not only if all are",
    )


def _responses(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--responses", help="Parquet table of responses")
    source.add_argument("--json-folder", help="folder with one JSON file per response")


def _query_options(parser: ArgumentParser) -> None:
    """An option for each parameter that some query has, of the type of its default."""
    for name, defaults in QUERY_OPTIONS.items():
        example = next(iter(defaults.values()))
        repeatable = isinstance(example, tuple)
        kind = type(example[0] if repeatable else example)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type={date: _day, datetime: _instant}.get(kind, kind),
            action="append" if repeatable else "store",
            help=f"for {', '.join(defaults)}" + ("; repeatable" if repeatable else ""),
        )


def _format_query_list() -> str:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    return "queries:\n" + "\n".join(
        f"  {name}\n    {text}" for name, text in summaries.items()
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands. The parsed arguments name their command in ``handler``."""
    parser = ArgumentParser("coinstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        handler: Callable, *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        name = handler.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(handler=handler)
        for add_option in options:
            add_option(command)
        return command

    add(commands.run, _lake, _responses, _strict)
    add(commands.ingest, _lake, _responses, _strict)
    add(commands.load_files, _lake, _strict).add_argument(
        "folder", help="folder of run files"
    )
    add(commands.publish, _lake, _strict).add_argument(
        "uploads", help="Parquet table of requests"
    )
    add(commands.daily, _lake, _bronze, _dates)
    add(commands.catch_up, _lake)
    add(commands.gold, _lake, _dates)
    add(commands.exchanges, _lake).add_argument(
        "snapshots", help="raw exchange snapshots"
    )
    add(commands.import_history, _lake).add_argument(
        "history", help="Parquet table like Silver"
    )
    add(commands.correct, _lake, _bronze, _dates)
    add(commands.reprocess, _lake, _bronze, _into)
    add(commands.release, _lake)
    add(commands.declare, _lake)
    add(commands.check, _lake, _bronze)
    add(commands.drill, _lake, _bronze)

    backfill = add(commands.backfill, _lake, _bronze)
    backfill.add_argument(
        "--first", type=_day, required=True, help="first day to replace"
    )
    backfill.add_argument(
        "--last", type=_day, required=True, help="last day to replace"
    )

    archive = add(commands.archive, _lake, _into)
    archive.add_argument(
        "--before", type=_day, required=True, help="first day that stays live"
    )

    cluster = add(commands.cluster, _lake, _into)
    cluster.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    compact = add(commands.compact, _lake, _into)
    compact.add_argument(
        "--file-megabytes", type=int, default=TARGET_FILE_BYTES // 2**20
    )

    stream = add(commands.stream, _lake)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--source", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument("--interval", help="time between batches, such as '1 hour'")
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    query = add(commands.query, _query_options)
    query.epilog, query.formatter_class = (
        _format_query_list(),
        RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--data", required=True, help="folder of input tables, or root of a lake"
    )
    query.add_argument("--output", required=True, help="new folder for the result")
    return parser


def _plain(value: object) -> object:
    return dataclasses.asdict(value) if dataclasses.is_dataclass(value) else str(value)


def _print_report(report: object) -> None:
    print(json.dumps(report, default=_plain))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        _print_report(
            args.handler(SparkSession.getActiveSession() or build_session(), args)
        )
    except commands.Unsuccessful as outcome:
        _print_report(outcome.report)
        logger.error("%s", outcome)
    except ValueError as error:
        logger.error("%s", error)
    except Exception:
        logger.exception("the command failed")
    else:
        return 0
    return 1
