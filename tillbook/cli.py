"""The command line: refresh a warehouse, keep it current, and query it."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillbook.books import Books
from tillbook.plans import incremental, loads, maintenance
from tillbook.plans.refresh import Refresh
from tillbook.plans.star_updates import SUMMARY_FEEDS
from tillbook.query_index import all_queries
from tillbook.reports.views import FACTS, publish_views
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.session import build_session
from tillbook.sources.csv_feeds import CsvSource
from tillbook.sources.feeds import FEEDS, PAYROLL, SALES
from tillbook.storage import files
from tillbook.storage.rule_history import RulesMismatchError
from tillbook.storage.table import SchemaChangeError, TableNotFoundError
from tillbook.storage.warehouse import GOLD, Warehouse
from tillbook.streaming.alerts import start_shortage_alerts
from tillbook.streaming.balances import start_account_balances
from tillbook.streaming.landing import LandingZone
from tillbook.streaming.sales import start_clean_sales, start_hourly_sales
from tillbook.streaming.uploads import start_uploads


def _load_feeds(warehouse: Warehouse, new: Books) -> None:
    available_feeds = [
        feed
        for feed in FEEDS
        if files.exists(new.spark, f"{new.folder}/{feed.name}.parquet")
    ]
    if not available_feeds:
        raise UsageError(f"{new.folder} holds no feed as <feed>.parquet")
    loads.load_feeds(
        warehouse, {feed: new.raw(feed) for feed in available_feeds}, new.rules
    )


_LOADERS = {
    "feeds": _load_feeds,
    "sales_fact": lambda warehouse, new: incremental.load_sales_fact(
        warehouse, new.raw(SALES), new.rules
    ),
    "monthly_summary": lambda warehouse, new: loads.load_monthly_summary(
        warehouse, {feed: new.raw(feed) for feed in SUMMARY_FEEDS}, new.rules
    ),
    "employee_history": lambda warehouse, new: incremental.load_employee_history(
        warehouse, new.raw(PAYROLL), new.rules
    ),
    "statements": lambda warehouse, new: loads.load_statements(
        warehouse, new.uploads(), new.rules
    ),
}
_STREAMS = {
    "uploads": start_uploads,
    "clean_sales": start_clean_sales,
    "hourly_sales": start_hourly_sales,
    "account_balances": start_account_balances,
    "shortage_alerts": start_shortage_alerts,
}


class UsageError(Exception):
    """Raised when the arguments parse but are invalid for the command."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        args.command(args)
    except UsageError as error:
        parser.error(str(error))
    except (
        AnalysisException,
        RulesMismatchError,
        SchemaChangeError,
        TableNotFoundError,
    ) as error:
        parser.exit(1, f"tillbook: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    rules_options = argparse.ArgumentParser(add_help=False)
    rules_options.add_argument(
        "--rules",
        type=_load_rules,
        default=DEFAULT_RULES,
        help="JSON file of rules to override",
    )

    warehouse_options = _warehouse_options(required=True)

    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--show", type=int, default=20, help="how many rows to print"
    )
    output_options.add_argument(
        "--output", help="write all rows to this new folder instead"
    )
    output_options.add_argument(
        "--output-format", default="parquet", choices=["parquet", "csv", "json"]
    )

    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="name all queries").set_defaults(
        command=_list_queries
    )

    query_options = [_warehouse_options(required=False), rules_options, output_options]
    query = commands.add_parser(
        "query", parents=query_options, help="run a query on raw tables or a warehouse"
    )
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that `list` gives",
    )
    query.add_argument("folder")
    query.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )
    query.set_defaults(command=_run_query)

    refresh = commands.add_parser(
        "refresh",
        parents=[warehouse_options, rules_options, output_options],
        help="rebuild all tables from CSV",
    )
    refresh.add_argument(
        "folder",
        help="holds <feed>.csv, or a folder <feed>, for each of the five feeds",
    )
    refresh.add_argument(
        "--source",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="FEED=NAME_IN_FOLDER",
    )
    refresh.add_argument(
        "--business-id",
        type=int,
        default=1,
        help="whose books files are that do not say",
    )
    refresh.add_argument(
        "--single-line",
        action="store_true",
        help="no value has a line break, so files can be split",
    )
    refresh.add_argument(
        "--same-headers",
        action="store_true",
        help="a feed's files all have the same header",
    )
    refresh.add_argument(
        "--infer-extras",
        action="store_true",
        help="infer the types of undeclared columns",
    )
    refresh.add_argument(
        "--text-ids",
        action="store_true",
        help="keep ids as text instead of requiring numbers",
    )
    refresh.add_argument(
        "--price-decimals",
        type=int,
        default=2,
        choices=range(2, 7),
        help="for prices below a cent",
    )
    refresh.add_argument(
        "--name", help="give the same name again to resume a refresh that stopped"
    )
    refresh.add_argument(
        "--replace-schemas",
        action="store_true",
        help="accept feeds whose columns have changed",
    )
    refresh.set_defaults(command=_run_refresh)

    load = commands.add_parser(
        "load",
        parents=[warehouse_options, rules_options],
        help="merge new raw rows into stored tables",
    )
    load.add_argument("name", choices=_LOADERS)
    load.add_argument("folder", help="holds the new rows as <table>.parquet")
    load.set_defaults(command=_run_load)

    stream = commands.add_parser(
        "stream",
        parents=[warehouse_options, rules_options],
        help="load files as they land",
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "folder", help="has a subfolder per table, in which Parquet files land"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, stop when all landed files are loaded",
    )
    stream.set_defaults(command=_run_stream)

    change_rules = commands.add_parser(
        "change-rules",
        parents=[warehouse_options],
        help="reprocess a warehouse under other rules",
    )
    change_rules.add_argument(
        "rules",
        type=_load_rules,
        help="JSON file of the rules that differ from the defaults",
    )
    change_rules.set_defaults(
        command=lambda args: maintenance.change_rules(_open_warehouse(args), args.rules)
    )

    purge = commands.add_parser(
        "purge",
        parents=[warehouse_options, output_options],
        help="list or erase businesses that have left",
    )
    purge.add_argument(
        "silent_since",
        type=datetime.fromisoformat,
        help="nothing was received from them since then",
    )
    purge.add_argument(
        "--erase",
        action="store_true",
        help="remove their rows for good, instead of listing them",
    )
    purge.set_defaults(command=_run_purge)

    sql = commands.add_parser(
        "sql",
        parents=[warehouse_options, rules_options, output_options],
        help="run SQL in the gold database",
    )
    sql.add_argument("statement")
    sql.set_defaults(command=_run_sql)
    return parser


def _warehouse_options(required: bool) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--warehouse", required=required, help="folder of the stored tables"
    )
    options.add_argument(
        "--prefix",
        default="tillbook",
        help="the databases are PREFIX_bronze, _silver and _gold",
    )
    options.add_argument(
        "--table-format", default="parquet", choices=["parquet", "orc"]
    )
    options.add_argument(
        "--by-month",
        action="store_true",
        help="partition a new warehouse by month, for small books",
    )
    return options


def _load_rules(path: str) -> Rules:
    try:
        return Rules.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_param_value(default: Any, text: str) -> Any:
    """Parse a parameter value using the type of its default."""
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    if isinstance(default, tuple):
        return tuple(_parse_param_value(default[0], part) for part in text.split(","))
    return type(default)(text)


def _open_warehouse(args: argparse.Namespace, read_only: bool = False) -> Warehouse:
    options = {
        "file_format": args.table_format,
        "by_day": not args.by_month,
        "read_only": read_only,
    }
    return Warehouse.with_prefix(
        build_session(), args.warehouse, args.prefix, **options
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.output_format, header=True, escape='"')
    else:
        df.show(args.show, truncate=False)


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    settable_params = [
        name
        for name, default in defaults.items()
        if isinstance(default, (int, float, str, date, tuple))
    ]
    options = {"rules": args.rules} if "rules" in defaults else {}
    for name, raw_value in args.set:
        if name not in settable_params:
            raise UsageError(
                f"{args.name} has no parameter {name!r}; it has: {', '.join(settable_params) or 'none'}"
            )
        try:
            options[name] = _parse_param_value(defaults[name], raw_value)
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from error
    if args.warehouse:
        if "warehouse" not in defaults:
            raise UsageError(f"{args.name} keeps no table, so it takes no --warehouse")
        options["warehouse"] = _open_warehouse(args)
    _write_or_show(query(build_session(), args.folder, **options), args)


def _run_refresh(args: argparse.Namespace) -> None:
    source_overrides = dict(args.source)
    unknown_feeds = sorted(source_overrides.keys() - {feed.name for feed in FEEDS})
    if unknown_feeds:
        raise UsageError(
            f"unknown feeds {unknown_feeds}; the feeds are: {', '.join(feed.name for feed in FEEDS)}"
        )
    paths = {
        feed: source_overrides.get(feed.name, f"{{{feed.name},{feed.name}.csv}}")
        for feed in FEEDS
    }
    options = {
        "business_id": args.business_id,
        "multi_line": not args.single_line,
        "same_headers": args.same_headers,
        "infer_extras": args.infer_extras,
        "text_ids": args.text_ids,
        "price_decimals": args.price_decimals,
    }
    sources = {
        feed: CsvSource(f"{args.folder}/{path}", **options)
        for feed, path in paths.items()
    }
    _write_or_show(
        Refresh(
            _open_warehouse(args), args.rules, args.name, args.replace_schemas
        ).run_from_csv(sources),
        args,
    )


def _run_load(args: argparse.Namespace) -> None:
    warehouse = _open_warehouse(args)
    _LOADERS[args.name](warehouse, Books(warehouse.spark, args.folder, args.rules))


def _run_stream(args: argparse.Namespace) -> None:
    landing_zone = LandingZone(args.folder, args.files_per_batch, args.interval)
    _STREAMS[args.name](
        _open_warehouse(args), landing_zone, args.rules
    ).awaitTermination()


def _run_purge(args: argparse.Namespace) -> None:
    warehouse = _open_warehouse(args, read_only=not args.erase)
    inactive_businesses = maintenance.find_inactive_businesses(
        warehouse, args.silent_since
    )
    _write_or_show(inactive_businesses, args)
    if args.erase:
        maintenance.erase_businesses(warehouse, inactive_businesses)


def _run_sql(args: argparse.Namespace) -> None:
    warehouse = _open_warehouse(args, read_only=True)
    rules = warehouse.rules.resolve(args.rules)
    warehouse.attach()
    spark = warehouse.spark
    gold_db = warehouse.databases[GOLD]
    if spark.catalog.databaseExists(gold_db):
        spark.catalog.setCurrentDatabase(gold_db)
    # An in-memory catalog does not persist views across sessions, so republish them if missing.
    has_facts = all(warehouse.gold(name).exists() for name in FACTS.values())
    if has_facts and not spark.catalog.tableExists("vw_business_kpi_summary"):
        publish_views(warehouse, rules)
    _write_or_show(spark.sql(args.statement), args)
