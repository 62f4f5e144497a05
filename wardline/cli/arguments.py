"""Argument parser for the CLI subcommands and their options."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime

from wardline.cli import commands
from wardline.plans.cohort import OPTIONAL_CRITERIA
from wardline.plans.extract import TABLES


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardline", description="Clinical cohort analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Callable[[Namespace], None],
        *shared_options: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        options = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for add_options in shared_options:
            add_options(options)
        return options

    options = add_command(
        "extract",
        commands.extract,
        _warehouse,
        _add_output_option,
        _add_format_option,
        _study,
    )
    options.add_argument("--tables", nargs="+", choices=TABLES, metavar="TABLE")
    options.add_argument("--columns", nargs="+", help="columns of the encounter table")
    options.add_argument(
        "--case-columns", nargs="+", help="columns of the inpatient case table"
    )
    options.add_argument("--ordered", action="store_true", help="sort by encounter")
    options.add_argument(
        "--wide-counts", action="store_true", help="64-bit attrition counts"
    )

    add_command(
        "export-facts",
        commands.export_facts,
        _warehouse,
        _add_output_option,
        _add_format_option,
        _study,
    )

    options = add_command(
        "backfill", commands.backfill, _warehouse, _add_output_option, _study
    )
    options.add_argument(
        "--until", type=_parse_date_or_datetime, help="stop after the month of this day"
    )
    options.add_argument(
        "--redo", nargs="+", type=_parse_date_or_datetime, default=[], metavar="DAY"
    )

    options = add_command("refresh", commands.refresh, _warehouse, _add_output_option)
    options.add_argument(
        "--columns", nargs="+", help="emergency columns; the same for every load"
    )
    options.add_argument(
        "--load", type=int, required=True, help="the number of this load"
    )
    options.add_argument(
        "--since",
        type=_parse_date_or_datetime,
        help="the first import date of this load",
    )
    options.add_argument(
        "--before",
        type=_parse_date_or_datetime,
        help="the first import date of the next load",
    )

    add_command("purge", commands.purge, _warehouse, _add_output_option)

    options = add_command(
        "release", commands.release, _add_output_option, _add_format_option
    )
    options.add_argument(
        "--extract", required=True, help="the folder of a stored extract"
    )
    options.add_argument(
        "--key-file", required=True, help="a file with the secret study key"
    )

    add_command("check", commands.check, _warehouse)
    add_command("validate", commands.validate, _warehouse, _add_output_option)

    options = add_command("copy", commands.copy, _add_output_option)
    options.add_argument(
        "tables", nargs="+", metavar="TABLE", help="plain or schema-qualified"
    )

    options = add_command(
        "sql", commands.sql, _warehouse, _add_date_range_options, _add_result_options
    )
    source_group = options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--text", help="one query")
    source_group.add_argument(
        "--script", help="CREATE TABLE name AS query; ... as text, file or URI"
    )
    source_group.add_argument(
        "--files",
        nargs="+",
        help="one query each; later ones may use earlier ones by file name",
    )

    options = add_command(
        "train", commands.train, _warehouse, _model, _add_date_range_options
    )
    options.add_argument(
        "--query", help="a file with the dataset query; default: the fever data"
    )
    query_group = options.add_argument_group("with --query")
    query_group.add_argument("--label", help="the column to learn")
    query_group.add_argument(
        "--keys", nargs="+", help="columns that identify a row, for a stable split"
    )
    query_group.add_argument("--features", nargs="+", help="default: all other columns")
    query_group.add_argument("--test-ratio", type=float)
    query_group.add_argument("--trees", type=int)
    query_group.add_argument("--depth", type=int)
    query_group.add_argument("--step", type=float, help="the learning rate")

    options = add_command("score", commands.score, _model, _add_result_options)
    source_group = options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="a Parquet table")
    source_group.add_argument(
        "--warehouse", help="a warehouse, for all its Celsius temperatures"
    )
    source_group.add_argument(
        "--rows", type=json.loads, help="a JSON list with one object per row"
    )
    options.add_argument(
        "--features", nargs="+", help="the inputs of an .onnx model, in order"
    )
    options.add_argument(
        "--per-class", action="store_true", help="a row for each row and class"
    )

    options = add_command(
        "export-model",
        commands.export_model,
        _model,
        _add_output_option,
        _add_format_option,
    )
    options.add_argument("--name", help="name the model in the table")

    options = add_command("stream", commands.stream, _folder, _add_output_option)
    options.add_argument("job", choices=commands.STREAM_JOBS)
    options.add_argument("--model", help="the saved model, for fever-scores")
    options.add_argument(
        "--follow", metavar="INTERVAL", help='keep running, e.g. "5 minutes"'
    )

    options = add_command("run", commands.run, _folder, _add_result_options)
    options.add_argument("query", help="a name that the list command shows")

    add_command("list", commands.list_queries)
    return parser


def _parse_date_or_datetime(text: str) -> date:
    """Parse an ISO date (e.g. 2024-12-31) or datetime (e.g. 2024-12-31T23:59:59)."""
    return date.fromisoformat(text) if len(text) <= 10 else datetime.fromisoformat(text)


def _warehouse(options: ArgumentParser) -> None:
    options.add_argument(
        "--warehouse",
        required=True,
        help="a folder of Parquet tables, catalog:[SCHEMA], or database:[SCHEMA] for DB_HOST etc.",
    )


def _folder(options: ArgumentParser) -> None:
    options.add_argument(
        "--warehouse", required=True, help="a folder of Parquet tables"
    )


def _add_output_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )


def _add_format_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )


def _add_result_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--output", help="store the result here instead of showing its first rows"
    )
    _add_format_option(options)


def _model(options: ArgumentParser) -> None:
    options.add_argument("--model", required=True, help="the folder of a saved model")


def _add_date_range_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--start",
        type=_parse_date_or_datetime,
        help="the first moment; a date means midnight",
    )
    options.add_argument(
        "--end",
        type=_parse_date_or_datetime,
        help="the last moment; a date means midnight",
    )


def _study(options: ArgumentParser) -> None:
    _add_date_range_options(options)
    options.add_argument(
        "--criteria", nargs="*", choices=OPTIONAL_CRITERIA, help="default: all"
    )
    options.add_argument("--min-age", type=int)
    options.add_argument("--diagnosis-patterns", nargs="+", metavar="PATTERN")
    options.add_argument("--complaint-patterns", nargs="+", metavar="PATTERN")
    options.add_argument("--listed-complaints", nargs="*", metavar="CODE")
    options.add_argument("--listed-diagnoses", nargs="*", metavar="CODE")
