"""Temporary tables for the intermediate results of a multi-step job."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barmill.runtime import new_scratch_path

Materializer = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    These tables survive executor loss, so Spark can clean up each step's shuffle files immediately.
    Shuffle cleanup is a session-level setting, so the writes run in a cloned session and the
    caller's is unchanged. Each call uses its own scratch directory, which is deleted on exit;
    anything needed afterwards must be checkpointed.
    """
    scratch_dir = new_scratch_path(spark)
    session = _clone_session(spark)
    session.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")

    def write_scratch(df: DataFrame) -> DataFrame:
        name = f"step_{uuid.uuid4().hex}"
        df.createGlobalTempView(name)
        try:
            step_df = session.table(f"{global_temp_db}.{name}")
            step_df.write.parquet(f"{scratch_dir}/{name}", compression="zstd")
        finally:
            spark.catalog.dropGlobalTempView(name)
        return spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")

    try:
        yield write_scratch
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _clone_session(spark: SparkSession) -> SparkSession:
    """Create a new session with the runtime configuration of `spark`."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session
