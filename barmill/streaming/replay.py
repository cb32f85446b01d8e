"""Replay stored tables through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barmill.functions.formulas import with_expr_columns
from barmill.operators.calendar import TradingCalendar
from barmill.runtime import new_scratch_path
from barmill.sources import csv_files
from barmill.sources.folders import Folder

NUM_BATCHES = 3


class StreamReplay:
    """Splits tables into batches of files and moves them to input directories batch by batch."""

    def __init__(self, spark: SparkSession, num_batches: int = NUM_BATCHES):
        self._spark = spark
        self._batches = num_batches
        self._routes: list[tuple[Folder, Folder]] = []

    def by_hash(self, *columns: str) -> str:
        """Return a SQL expression that assigns rows to batches by hashing `columns`."""
        return f"pmod(xxhash64({', '.join(columns)}), {self._batches})"

    def by_date(self, date_col: str, calendar: TradingCalendar) -> str:
        """Return a SQL expression that splits trading days evenly into date-ordered batches."""
        return f"{calendar.ordinal(date_col)} * {self._batches} DIV {len(calendar) + 1}"

    def parquet_inbox(self, df: DataFrame, batch_expr: str) -> str:
        """Stage `df` as Parquet files and return the input directory they will be moved to."""
        staging_dir, inbox = self._new_route()
        with_expr_columns(df, batch=batch_expr).write.partitionBy("batch").parquet(
            staging_dir
        )
        return inbox

    def csv_inbox(self, lines: DataFrame, batch_expr: str) -> str:
        """Stage `lines` in their respective CSV files and return the stream's input directory."""
        staging_dir, inbox = self._new_route()
        csv_files.write_files(
            with_expr_columns(lines, batch=batch_expr), staging_dir, "batch"
        )
        return inbox

    def run(self, start_job: Callable[[], StreamingQuery]) -> None:
        """Deliver each batch and run the job, which resumes from its checkpoint every time."""
        for batch_dir in (f"batch={batch_id}" for batch_id in range(self._batches)):
            for staging_dir, inbox in self._routes:
                if batch_dir in staging_dir.names():
                    staging_dir.move(batch_dir, f"{inbox.path}/{batch_dir}")
            start_job().awaitTermination()

    def _new_route(self) -> tuple[str, str]:
        root = new_scratch_path(self._spark)
        staging_dir = Folder(self._spark, f"{root}/staged")
        inbox = Folder(self._spark, f"{root}/inbox")
        inbox.create()
        self._routes.append((staging_dir, inbox))
        return staging_dir.path, inbox.path
