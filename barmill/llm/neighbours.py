"""Approximate nearest neighbours by inner product, using an IVF index and adaptive dimension scans.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and
split into equal-sized shards, so a skewed list simply spans several shards. A task loads and
rotates its shard once, then streams in blocks all queries that probe one of its lists.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr, xxhash64
from pyspark.sql.types import StructType

from barmill.functions.formulas import sql_array, with_expr_columns, aliased_columns
from barmill.llm.batches import lengths_to_offsets
from barmill.llm.corpus import seeded_sample
from barmill.llm.dimension_scan import (
    ROUNDING_TOLERANCE,
    TopKNeighbours,
    as_matrix,
    to_column_blocks,
    prune_candidate_pairs,
)
from barmill.llm.skew import get_shuffle_partitions
from barmill.operators.ranking import top_n_per_group
from barmill.runtime import materialize, materialize_with_metrics
from barmill.sources.tables import empty_table

MAX_LISTS = 4096
FIT_ROWS_PER_LIST = 32
KMEANS_ITERATIONS = 8
TUNING_QUERIES = 256
# Aim for one shard per task, subject to these bounds on a shard's row count and memory.
MIN_SHARD_ROWS = 8192
MAX_SHARD_VALUES = 1 << 23
BLOCK_QUERIES = 1024
ROWS_PER_CHUNK = 128
MATCH_SCHEMA = "query_id LONG, query_key LONG, vec_id LONG, score DOUBLE"


@dataclass(frozen=True)
class _IvfQuantizer:
    centroids: np.ndarray
    rotation: np.ndarray

    def matrix(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return as_matrix(rows["embedding"], len(self.rotation))

    def lists_by_promise(self, queries: np.ndarray) -> np.ndarray:
        return np.argsort(-queries @ self.centroids.T, axis=1, kind="stable").astype(
            np.int32
        )


@dataclass(frozen=True)
class _SearchConfig:
    space: _IvfQuantizer
    k: int
    n_probes: int
    exact: bool


class SearchMetrics:
    """Accumulators for the `pairs` compared and `dimensions` read, including task retries."""

    def __init__(self, spark: SparkSession):
        self.pairs, self.dimensions = (
            spark.sparkContext.accumulator(0) for _ in range(2)
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    seed: int = 0,
    effort: SearchMetrics | None = None,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours: query_id, rank (1-based), vec_id, score.

    Both inputs need `vec_id` and `embedding`. The score is the exact inner product in double
    precision, ties are broken by the smaller id, and a query never matches its own id. Centroids
    are fitted on at most MAX_LISTS * FIT_ROWS_PER_LIST vectors, but all vectors are indexed. Up to
    TUNING_QUERIES queries are first run by brute force to estimate how many lists must be probed to
    reach the target `recall`. A `recall` of 1 makes the search exact: it probes all lists and
    disables probabilistic pruning.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are dropped, as
    are rows with a null id. Shorter vectors are zero-padded. Identical rows are deduplicated, and
    different vectors with the same id are treated as separate candidates or queries. Other columns
    are ignored. Empty input produces empty output.
    """
    metric_exprs = {"n_rows": "count(*)", "n_dimensions": "max(size(embedding))"}
    vectors, vector_stats = materialize_with_metrics(
        _select_valid_vectors(vectors), **metric_exprs
    )
    queries, query_stats = materialize_with_metrics(
        _select_valid_vectors(queries), **metric_exprs
    )
    n_vectors = vector_stats["n_rows"]
    n_queries = query_stats["n_rows"]
    matches = empty_table(vectors.sparkSession, MATCH_SCHEMA)
    if n_vectors and n_queries:
        n_dimensions = max(vector_stats["n_dimensions"], query_stats["n_dimensions"])
        quantizer = _fit_quantizer(vectors, n_vectors, n_dimensions, seed)
        n_probes = len(quantizer.centroids)
        if recall < 1:
            sample = seeded_sample(
                queries, ["key"], TUNING_QUERIES, n_queries, seed
            ).toArrow()
            n_probes = _estimate_n_probes(vectors, sample, quantizer, k, recall)
        config = _SearchConfig(quantizer, k, n_probes, exact=recall >= 1)
        matches = _search(
            vectors,
            queries,
            n_queries,
            config,
            effort or SearchMetrics(matches.sparkSession),
        )
    return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return the distinct valid rows, with a hash `key` to distinguish rows that share an id."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    return (
        rows.select(col("vec_id").cast("long"), "embedding")
        .where(f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)")
        .distinct()
        .withColumn("key", xxhash64("vec_id", "embedding"))
    )


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        found, ["query_id", "query_key"], ["score DESC", "vec_id"], k, "rank"
    )


def _fit_quantizer(
    vectors: DataFrame, n_vectors: int, n_dimensions: int, seed: int
) -> _IvfQuantizer:
    n_lists = min(isqrt(n_vectors), MAX_LISTS)
    # Use a different seed from the tuning queries, or they would all be in the training sample.
    sample = seeded_sample(
        vectors, ["key"], n_lists * FIT_ROWS_PER_LIST, n_vectors, seed + 1
    )
    sample = as_matrix(sample.toArrow()["embedding"], n_dimensions)
    centroids = sample[:n_lists]
    for _ in range(KMEANS_ITERATIONS):
        _, list_ids, sizes = np.unique(
            _nearest_centroids(sample, centroids),
            return_inverse=True,
            return_counts=True,
        )
        sums = np.add.reduceat(
            sample[np.argsort(list_ids, kind="stable")], lengths_to_offsets(sizes)[:-1]
        )
        centroids = sums / sizes[:, None]
    gaussian = np.random.default_rng(seed).standard_normal((n_dimensions, n_dimensions))
    return _IvfQuantizer(centroids, np.linalg.qr(gaussian).Q)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.split(vectors, range(BLOCK_QUERIES, len(vectors), BLOCK_QUERIES))
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _estimate_n_probes(
    vectors: DataFrame, sample: pa.Table, space: _IvfQuantizer, k: int, recall: float
) -> int:
    """Return the minimum number of lists to probe per query to reach `recall` on the sample."""
    query_ids = sample["vec_id"].to_numpy()
    queries = space.matrix(sample)
    keys = sample["key"].to_numpy()

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = TopKNeighbours(query_ids, queries, k)
        for rows in _split_batches(batches):
            matrix = space.matrix(rows)
            thresholds = top_k.needed - ROUNDING_TOLERANCE * np.abs(top_k.needed)
            pairs = np.nonzero(queries @ matrix.T >= thresholds[:, None])
            top_k.offer(*pairs, rows["vec_id"].to_numpy(), matrix)
        yield from top_k.table(keys).to_batches()

    ground_truth = _rank_top_k(vectors.mapInArrow(brute_force_search, MATCH_SCHEMA), k)
    grouped_matches = vectors.join(broadcast(ground_truth), "vec_id").groupBy(
        "query_key", "rank"
    )
    ground_truth = grouped_matches.agg(
        *aliased_columns(embedding="max(embedding)")
    ).toArrow()
    if not len(ground_truth):
        return 1
    key_order = np.argsort(keys)
    query_idx = key_order[
        np.searchsorted(keys[key_order], ground_truth["query_key"].to_numpy())
    ]
    list_ranks = np.argsort(space.lists_by_promise(queries), axis=1)
    required_probes = (
        list_ranks[
            query_idx, _nearest_centroids(space.matrix(ground_truth), space.centroids)
        ]
        + 1
    )
    return int(np.quantile(required_probes, recall, method="higher"))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, BLOCK_QUERIES)
            for offset in range(0, len(batch), BLOCK_QUERIES)
        )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    n_queries: int,
    search: _SearchConfig,
    effort: SearchMetrics,
) -> DataFrame:
    """Return the top `k` vectors for each query in each shard that it probes."""
    assigned = StructType([*vectors.schema]).add("list", "integer")
    assigned = materialize(
        vectors.mapInArrow(partial(_assign_ivf_lists, search.space), assigned)
    )
    list_sizes = np.zeros(len(search.space.centroids), np.int64)
    for list_id, size in assigned.groupBy("list").count().collect():
        list_sizes[list_id] = size
    list_offsets = lengths_to_offsets(list_sizes)
    n_vectors = int(list_sizes.sum())
    n_tasks = get_shuffle_partitions(vectors)
    shard_rows = max(-(-n_vectors // n_tasks), MIN_SHARD_ROWS)
    shard_rows = min(shard_rows, MAX_SHARD_VALUES // len(search.space.rotation))
    n_shards = -(-n_vectors // shard_rows)
    # Replicate shards only if tasks would be idle, and at most once per `shard_rows` queries.
    n_replicas = max(min(n_tasks // n_shards, n_queries // shard_rows), 1)

    start, size = (
        f"{sql_array(values.tolist())}[list]" for values in (list_offsets, list_sizes)
    )
    index = with_expr_columns(
        assigned,
        shard=f"({start} + pmod(key, {size})) DIV {shard_rows}",
        copy=f"explode(sequence(0L, {n_replicas - 1}))",
    )
    routed = StructType(
        [*queries.schema, *StructType.fromDDL("shard LONG, lists ARRAY<INT>")]
    )
    routed = queries.mapInArrow(
        partial(_route_queries_to_shards, search, list_offsets, shard_rows), routed
    )
    return (
        index.unionByName(
            with_expr_columns(routed, copy=f"pmod(key, {n_replicas})"),
            allowMissingColumns=True,
        )
        .repartitionById(
            n_shards * n_replicas, expr(f"int(shard * {n_replicas} + copy)")
        )
        .sortWithinPartitions(asc_nulls_last("list"), "vec_id", "key")
        .mapInArrow(partial(_scan_shard, search, effort), MATCH_SCHEMA)
    )


def _assign_ivf_lists(
    space: _IvfQuantizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _split_batches(batches):
        list_ids = _nearest_centroids(space.matrix(rows), space.centroids)
        yield rows.append_column("list", pa.array(list_ids, pa.int32()))


def _route_queries_to_shards(
    search: _SearchConfig,
    edges: np.ndarray,
    shard_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and shard, with the lists to probe in descending centroid score.

    A query probes additional lists if its first `n_probes` hold fewer than `k` other vectors.
    """
    quantizer = search.space
    k = search.k
    n_probes = search.n_probes
    list_sizes = np.diff(edges)
    first_shard = edges[:-1] // shard_rows
    end_shard = -(-edges[1:] // shard_rows)
    for rows in _split_batches(batches):
        for row_idx, list_ids in enumerate(
            quantizer.lists_by_promise(quantizer.matrix(rows))
        ):
            list_ids = list_ids[
                : max(n_probes, np.cumsum(list_sizes[list_ids]).searchsorted(k + 1) + 1)
            ]
            n_shards = end_shard[list_ids] - first_shard[list_ids]
            offsets = lengths_to_offsets(n_shards)
            shards = np.repeat(
                first_shard[list_ids] - offsets[:-1], n_shards
            ) + np.arange(offsets[-1])
            probed = np.repeat(list_ids, n_shards)[np.argsort(shards, kind="stable")]
            shards, n_lists = np.unique(shards, return_counts=True)
            routed = rows.take(np.full(len(shards), row_idx)).append_column(
                "shard", pa.array(shards)
            )
            probed = pa.ListArray.from_arrays(lengths_to_offsets(n_lists), probed)
            yield routed.append_column("lists", probed)


def _scan_shard(
    search: _SearchConfig, effort: SearchMetrics, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load the shard from the partition's leading rows, then run the queries that follow them."""
    batches, index_batches = iter(batches), []
    for batch in batches:
        n_indexed = len(batch) - batch["list"].null_count
        index_batches.append(batch[:n_indexed])
        if n_indexed < len(batch):
            shard = _Shard(search, pa.Table.from_batches(index_batches))
            for block in _split_batches(chain([batch[n_indexed:]], batches)):
                yield from shard.answer(block, effort).to_batches()


class _Shard:
    """Vectors sorted by inverted list, stored both unmodified and as rotated column blocks."""

    def __init__(self, search: _SearchConfig, rows: pa.Table):
        self._search = search
        self._vectors = search.space.matrix(rows)
        self._ids = rows["vec_id"].to_numpy()
        self._lists = rows["list"].to_numpy()
        self._rotated = to_column_blocks(self._vectors, search.space.rotation)
        self._norms = np.linalg.norm(self._vectors, axis=1)

    def answer(self, block: pa.RecordBatch, effort: SearchMetrics) -> pa.Table:
        quantizer = self._search.space
        queries = quantizer.matrix(block)
        query_norms = np.linalg.norm(queries, axis=1)
        unit_queries = to_column_blocks(
            queries / query_norms[:, None], quantizer.rotation
        )
        top_k = TopKNeighbours(block["vec_id"].to_numpy(), queries, self._search.k)

        for list_id, active_idx in _schedule_probes(block["lists"]):
            start, end = np.searchsorted(self._lists, [list_id, list_id + 1])
            active_queries = [columns[active_idx] for columns in unit_queries]
            for chunk_start in range(start, end, ROWS_PER_CHUNK):
                rows = slice(chunk_start, min(chunk_start + ROWS_PER_CHUNK, end))
                # Pruning is most effective when queries and vectors have similar norms.
                scale = self._norms[rows].mean()
                query_idx, vector_idx, n_dimensions_read = prune_candidate_pairs(
                    active_queries,
                    [columns[rows] / scale for columns in self._rotated],
                    top_k.needed[active_idx] / query_norms[active_idx] / scale,
                    self._search.exact,
                )
                top_k.offer(
                    active_idx[query_idx],
                    vector_idx,
                    self._ids[rows],
                    self._vectors[rows],
                )
                effort.pairs.add(len(active_idx) * len(self._ids[rows]))
                effort.dimensions.add(n_dimensions_read)
        return top_k.table(block["key"].to_numpy())


def _schedule_probes(probes: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (list id, indices of the queries that probe it).

    Each query's top-ranked list comes first, to raise its pruning threshold early.
    """
    list_ids = probes.flatten().to_numpy()
    n_lists = probes.value_lengths().to_numpy()
    query_idx = np.repeat(np.arange(len(probes)), n_lists)
    is_first_probe = np.diff(query_idx, prepend=-1) > 0
    for mask in (is_first_probe, ~is_first_probe):
        order = np.argsort(list_ids[mask], kind="stable")
        unique_list_ids, starts = np.unique(list_ids[mask][order], return_index=True)
        yield from zip(unique_list_ids, np.split(query_idx[mask][order], starts[1:]))
