"""The command line: the daily runs, single jobs, the streaming jobs and the ready-made queries."""

import argparse
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from pathlib import Path
from typing import Self

from pyspark.sql import SparkSession

from barmill.functions.dates import EXCHANGE_TIMEZONE, get_business_date
from barmill.jobs import (
    audit,
    bar_versions,
    book_summary,
    daily,
    fetch,
    first_run,
    report,
    signal_history,
    store_facts,
    sync,
    trading,
)
from barmill.plans.directory import discover_queries
from barmill.runtime import build_session
from barmill.settings import FETCHED_BREAKOUT_RULE, BreakoutRule, Retention, Strategy
from barmill.sources.warehouse import Warehouse
from barmill.streaming import accounts, alerts, bars, orders

MAX_DISPLAY_ROWS = 40
STREAMS = ("feed", "csv", "orders", "breakouts", "stops", "drawdowns")
JOBS = ("sync", "resync", "signals", "versions", "audit", "risk", "summaries", "replay")


@dataclass(frozen=True)
class Settings:
    """Application settings, with one field per section of the settings file."""

    strategy: Strategy = Strategy()
    retention: Retention = Retention()
    breakout: BreakoutRule = BreakoutRule()
    fetched_breakout: BreakoutRule = FETCHED_BREAKOUT_RULE

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a TOML file that overrides the defaults. Unknown sections and keys are errors."""
        try:
            sections = tomllib.loads(Path(path).read_text(encoding="utf-8")).items()
            return cls(
                **{
                    name: replace(getattr(cls, name), **overrides)
                    for name, overrides in sections
                }
            )
        except (OSError, tomllib.TOMLDecodeError, AttributeError, TypeError) as error:
            raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barmill").setLevel(logging.INFO)
    return args.run(build_session(), args)


def _run_daily_command(spark: SparkSession, args: argparse.Namespace) -> int:
    strategy = args.settings.strategy
    retention = args.settings.retention
    summary_df = daily.run_daily(
        spark, args.source, args.warehouse, args.at, strategy, retention, args.csv
    )
    summary_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 1 if summary_df.isEmpty() else 0


def _run_open_command(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse, args.source)
    account_ids_df = spark.createDataFrame(
        [(account_id,) for account_id in args.accounts], "account_id BIGINT"
    )
    trading.open_accounts(
        warehouse, account_ids_df, get_business_date(args.at), args.settings.strategy
    )
    return 0


def _run_breakout_command(spark: SparkSession, args: argparse.Namespace) -> int:
    rule = args.settings.fetched_breakout
    report_df = fetch.run_breakout_day(
        spark, args.source, args.warehouse, args.on, rule
    )
    report_df.orderBy("pick_rank").show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse, args.source)
    strategy = args.settings.strategy
    match args.job:
        case "sync":
            return 0 if sync.sync_feed(warehouse, get_business_date(args.at)) else 1
        case "resync":
            return (
                0
                if sync.sync_full_history(
                    warehouse, get_business_date(args.at), recheck=True
                )
                else 1
            )
        case "signals":
            signal_history.refresh(warehouse, strategy)
        case "versions":
            bar_versions.load(warehouse)
        case "audit":
            audit.audit_ledger(warehouse, strategy)
        case "risk":
            report.write_risk_report(warehouse, strategy).show(
                MAX_DISPLAY_ROWS, truncate=False
            )
        case "summaries":
            store_facts.refresh_store_stats(warehouse)
            book_summary.refresh_book_summary(warehouse)
        case "replay":
            retention = args.settings.retention
            as_of = get_business_date(args.at)
            first_run.replay_new_accounts(warehouse, strategy, retention, as_of=as_of)
    return 0


def _run_stream_command(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse, args.source)
    input_dir = args.inbox
    trigger_interval = args.every
    strategy = args.settings.strategy
    match args.job:
        case "feed":
            query = bars.ingest_feed_stream(warehouse, input_dir, trigger_interval)
        case "csv":
            query = bars.ingest_csv_stream(warehouse, input_dir, trigger_interval)
        case "orders":
            input_dirs = (f"{input_dir}/orders", f"{input_dir}/bars")
            query = orders.match_orders(
                warehouse, *input_dirs, strategy, trigger_interval
            )
        case "breakouts":
            query = alerts.watch_breakouts(
                warehouse, input_dir, args.settings.breakout, trigger_interval
            )
        case "stops":
            query = alerts.watch_stops(warehouse, input_dir, strategy, trigger_interval)
        case "drawdowns":
            query = accounts.track_drawdowns(warehouse, input_dir, trigger_interval)
    query.awaitTermination()
    return 0


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> int:
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _run_unused_command(spark: SparkSession, args: argparse.Namespace) -> int:
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)
    return 0


def _run_detach_command(spark: SparkSession, args: argparse.Namespace) -> int:
    Warehouse(spark, args.warehouse).detach()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(EXCHANGE_TIMEZONE)
    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument(
        "--source", required=True, help="folder of delivered and starting tables"
    )
    job_parser.add_argument(
        "--warehouse", required=True, help="folder that the job keeps up to date"
    )
    job_parser.add_argument(
        "--settings", type=Settings.read, default=Settings(), help="TOML file"
    )
    run_time_parser = argparse.ArgumentParser(add_help=False, parents=[job_parser])
    run_time_parser.add_argument(
        "--at", type=datetime.fromisoformat, default=now, help="run time (now)"
    )

    parser = argparse.ArgumentParser(prog="barmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    command = subparsers.add_parser(
        "daily", parents=[run_time_parser], help="sync, check, trade and report"
    )
    command.add_argument("--csv", help="folder of CSV files to load if the feed fails")
    command.set_defaults(run=_run_daily_command)

    command = subparsers.add_parser(
        "open", parents=[run_time_parser], help="open new accounts"
    )
    command.add_argument("accounts", type=int, nargs="+", metavar="ID")
    command.set_defaults(run=_run_open_command)

    command = subparsers.add_parser(
        "breakout", parents=[job_parser], help="the older source's daily run"
    )
    command.add_argument(
        "--on", type=date.fromisoformat, default=now.date(), help="run date"
    )
    command.set_defaults(run=_run_breakout_command)

    command = subparsers.add_parser(
        "job", parents=[run_time_parser], help="run one batch job by itself"
    )
    command.add_argument("job", choices=JOBS)
    command.set_defaults(run=_run_job_command)

    command = subparsers.add_parser(
        "stream", parents=[job_parser], help="work off arriving files"
    )
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    command.add_argument(
        "--every", help='keep watching at this interval, such as "1 minute"'
    )
    command.set_defaults(run=_run_stream_command)

    command = subparsers.add_parser("query", help="run a ready-made query")
    command.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    command.add_argument("--data", required=True, help="folder of tables")
    command.add_argument(
        "--output", help="new folder for the result; else its start is shown"
    )
    command.set_defaults(run=_run_query_command)

    command = subparsers.add_parser(
        "unused", help="list warehouse folders that no table needs now"
    )
    command.add_argument("--warehouse", required=True)
    command.set_defaults(run=_run_unused_command)

    command = subparsers.add_parser(
        "detach", help="copy in what is still read from the source"
    )
    command.add_argument("--warehouse", required=True)
    command.set_defaults(run=_run_detach_command)
    return parser
