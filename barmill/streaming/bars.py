"""Streaming ingestion of feed and CSV files into the bar store.

Files may arrive in any order and late data is always accepted, so there is no watermark. Instead,
the store tracks each bar's version, and an older version never overwrites a newer one. Each
micro-batch reads and rewrites only the buckets for its own months and symbols.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barmill.functions.formulas import aliased_columns
from barmill.jobs.bar_store import BarBatch, merge_writes
from barmill.runtime import materialize
from barmill.sources import csv_files, feed
from barmill.sources.tables import BARS, FEED, LOADED_FILES, stream_table
from barmill.sources.warehouse import Warehouse, TableWrite, append
from barmill.streaming.sink import publish_batches


def ingest_feed_stream(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert bars and factors from the feed files that arrive in `inbox`."""

    def build_writes(batch: DataFrame) -> list[TableWrite]:
        return merge_writes(
            warehouse, BarBatch.of("feed", feed.clean_bars(batch)), ["ingest_seq"]
        )

    stream = stream_table(warehouse.spark, inbox, FEED)
    return publish_batches(stream, warehouse, "feed", build_writes, interval)


def ingest_csv_stream(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert bars and factors from the CSV files that arrive in `inbox`, and log each file."""

    def build_writes(batch: DataFrame) -> list[TableWrite]:
        lines = csv_files.pair_lines_with_header(batch).where("data_line != ''")
        parsed = materialize(csv_files.parse_lines(lines))
        file_stats = parsed.groupBy("file_name").agg(
            *aliased_columns(
                n_ok="count_if(verdict = 'ok')",
                n_rejected="count_if(verdict != 'ok')",
                first_date="min(tradedate)",
                last_date="max(tradedate)",
            )
        )
        bar_batch = BarBatch.of("csv", csv_files.get_latest_bars(parsed))
        bar_writes = merge_writes(warehouse, bar_batch, ["line_seq", "file_name"])
        return [*bar_writes, append(LOADED_FILES, file_stats)]

    stream = csv_files.read_text(warehouse.spark.readStream, inbox)
    return publish_batches(stream, warehouse, "csv_files", build_writes, interval)


def get_load_log(warehouse: Warehouse) -> DataFrame:
    """Summarize each loaded CSV file's valid lines, rejected lines and bars still in the store."""
    csv_bars = warehouse.read(BARS).where("file_name IS NOT NULL")
    return (
        warehouse.read(LOADED_FILES)
        .unionByName(
            csv_bars.select("file_name", "tradedate", "volume"),
            allowMissingColumns=True,
        )
        .groupBy("file_name")
        .agg(
            *aliased_columns(
                n_ok="sum(n_ok)",
                n_rejected="sum(n_rejected)",
                first_date="min(first_date)",
                last_date="max(last_date)",
                n_current="count(tradedate)",
                current_volume="coalesce(sum(volume), 0)",
            )
        )
        .where("n_ok IS NOT NULL")
    )
