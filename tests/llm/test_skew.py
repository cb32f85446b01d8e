"""Tests for the data skew, scratch table and seeded sampling helpers."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from barmill.llm.corpus import seeded_sample
from barmill.llm.scratch import scratch_tables
from barmill.llm.skew import with_row_number_per_key, salted_join
from tests.llm.corpora import collect_sorted_tuples


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = session.range(100).selectExpr("id AS key", "id * 10 AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3_000
    )


def test_row_numbers_match_window_function_for_hot_and_rare_keys(spark):
    df = spark.range(900).selectExpr("id", "IF(id % 3 = 0, -1, id % 200) AS key")
    expected_df = df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY id)")
    assert collect_sorted_tuples(
        with_row_number_per_key(df, ["key"], ["id"], "copy", hot_rows=10)
    ) == collect_sorted_tuples(expected_df)


def test_scratch_tables_respect_session_config_without_modifying_it(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    original_conf = session.conf.getAll
    with scratch_tables(session) as materialize:
        assert len(materialize(session.range(6, numPartitions=1)).inputFiles()) == 3
        assert session.conf.getAll == original_conf


def test_seeded_sample_with_threshold_matches_full_sort(spark):
    df = spark.range(50_000)
    expected_df = df.orderBy(xxhash64(lit(3), "id")).limit(100)
    assert collect_sorted_tuples(
        seeded_sample(df, ["id"], 100, 50_000, seed=3)
    ) == collect_sorted_tuples(expected_df)
