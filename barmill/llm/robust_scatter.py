"""Minimum covariance determinant (MCD) estimates for many groups of points at once.

A group's estimate is the mean and covariance of the fixed-size subset of its points whose
covariance has the smallest determinant. It is found with concentration steps, or C-steps (Rousseeuw
and Van Driessen, 1999): each iteration refits on the points closest to the current estimate. A step
makes two passes over all points, which are stored in blocks of bounded size. The first builds a
distance histogram to find the radius that contains the subset, and the second sums the moments
within that radius. Only counts and sums are aggregated across the blocks of a group.

The identity matrix is added to each covariance, as in the regularised MCD (Boudt et al., 2020). A
group of mostly identical points therefore still has an estimate, and inputs should be scaled so
that 1 is the smallest meaningful spread.
"""

from collections.abc import Callable, Iterable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, zip_with

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.llm.skew import join_group_values
from barmill.operators.keyed import hint_shuffle_join, broadcast_if_small
from barmill.operators.ranking import top_n_per_group
from barmill.runtime import materialize, materialize_with_metrics

BLOCK_POINTS = 8192
# Coordinates are rounded to this many steps per unit, so sums are exact regardless of order.
GRID = 64
# Histogram bins per doubling of the squared distance. A bin is included or excluded as a whole.
LEVELS_PER_OCTAVE = 256
# A search has converged when a step reduces the log-determinant by less than this.
MIN_IMPROVEMENT = 0.01
REWEIGHTING_QUANTILE = 0.975

_SEARCH_KEY = ["group", "start"]
_ESTIMATE_SCHEMA = (
    "centre ARRAY<DOUBLE>, whitening ARRAY<ARRAY<DOUBLE>>, log_determinant DOUBLE"
)

BlockAggregator = Callable[[np.ndarray, dict], dict[str, np.ndarray | list]]


def fit_robust_estimates(
    points: DataFrame, n_dimensions: int, support: float = 0.75
) -> DataFrame:
    """Fit the `point` column per `group`, returning `centre`, `whitening` matrix and `n_points`.

    Points are deduplicated first. Up to a fraction 1 - `support` of them may be outliers. The raw
    MCD estimate is reweighted: the result is refit on all points that are inliers under it.
    """
    blocks = _PointBlocks(points, n_dimensions)
    radius = _quantize_distances(
        chi_square_quantile(REWEIGHTING_QUANTILE, n_dimensions)
    )
    raw = with_expr_columns(blocks.concentrated(support), radius=str(radius))
    reweighted = blocks.within_radius(raw, REWEIGHTING_QUANTILE).join(
        hint_shuffle_join(blocks.sizes), "group"
    )
    return reweighted.select("group", "centre", "whitening", "n_points")


def fit_raw_estimates(
    points: DataFrame, n_dimensions: int, support: float = 0.75
) -> DataFrame:
    """Fit MCD estimates without reweighting: group, centre, whitening and log_determinant."""
    return _PointBlocks(points, n_dimensions).concentrated(support).drop("start")


def squared_mahalanobis_distance(
    point: Column, centre: Column, whitening: Column
) -> Column:
    """Return the squared Mahalanobis distance of a point under an estimate."""

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    offset = zip_with(point, centre, lambda x, mean: x - mean)
    return aggregate(whitening, lit(0.0), lambda acc, row: acc + dot(row, offset) ** 2)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile at `probability` for `dof` degrees of freedom."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def consistency_factor(fraction: float, dof: int) -> float:
    """Return the covariance correction for normal data truncated to its central `fraction`."""
    if fraction == 1:
        return 1.0
    scaled_quantile = chi_square_quantile(fraction, dof) / (dof + 2)
    return fraction / _wilson_hilferty_distribution(dof + 2).cdf(
        scaled_quantile ** (1 / 3)
    )


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the cube root of chi-square / `dof`."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)


class _PointBlocks:
    """The distinct points of each group, packed into rows of up to roughly BLOCK_POINTS points."""

    def __init__(self, points: DataFrame, n_dimensions: int):
        self._n_dimensions = n_dimensions
        self._groups, metrics = materialize_with_metrics(
            points.groupBy("group").agg(
                *aliased_columns(n_blocks=f"ceil(count(*) / {BLOCK_POINTS})")
            ),
            n_blocks="coalesce(sum(n_blocks), 0)",
        )
        self._n_blocks = metrics["n_blocks"]
        distinct_points = points.select("group", "point").distinct()
        self._rows = materialize(
            join_group_values(
                distinct_points, self._groups, ["group"], self._n_blocks, "point"
            )
            .groupBy("group", *aliased_columns(block="pmod(xxhash64(point), n_blocks)"))
            .agg(
                *aliased_columns(
                    points="flatten(collect_list(point))", n_points="count(*)"
                )
            )
        )
        self.sizes = self._rows.groupBy("group").agg(
            *aliased_columns(n_points="sum(n_points)")
        )

    def concentrated(self, support: float) -> DataFrame:
        """Run C-steps to convergence from two initial estimates and return the best per group."""
        active = materialize(self._starts())
        converged = None
        while True:
            levels = self._summarised(
                active, _count_distance_levels, "value LONG, n LONG"
            )
            radii = _quantiles_from_counts(
                levels, _SEARCH_KEY, support
            ).withColumnRenamed("value", "radius")
            previous = active.select(
                *_SEARCH_KEY, col("log_determinant").alias("before")
            )
            updated = self.within_radius(
                active.join(hint_shuffle_join(radii), _SEARCH_KEY), support
            )
            improved = f"before - log_determinant >= {MIN_IMPROVEMENT}"
            step_df, metrics = materialize_with_metrics(
                updated.join(hint_shuffle_join(previous), _SEARCH_KEY),
                n_searching=f"count_if({improved})",
            )
            active, newly_converged = (
                step_df.where(c).drop("before") for c in (improved, f"NOT {improved}")
            )
            converged = (
                newly_converged
                if converged is None
                else converged.union(newly_converged)
            )
            if not metrics["n_searching"]:
                best = top_n_per_group(
                    converged, ["group"], ["log_determinant", "start"], 1, "place"
                )
                return best.drop("place")

    def within_radius(self, searches: DataFrame, fraction: float) -> DataFrame:
        """Refit each search on the points within its `radius`, about `fraction` of the group."""

        def compute_inlier_moments(points: np.ndarray, search: dict) -> dict[str, list]:
            return _compute_moments(
                points[_compute_distance_levels(points, search) <= search["radius"]]
            )

        return self._solved(
            self._summarised(searches, compute_inlier_moments, "moments ARRAY<DOUBLE>"),
            fraction,
        )

    def _starts(self) -> DataFrame:
        """Return two initial estimates per group: the classical fit and a median ball."""
        classical, median_ball = (
            self._groups.select("group", lit(n).alias("start")) for n in (0, 1)
        )
        block_moments = self._summarised(
            classical,
            lambda points, _: _compute_moments(points),
            "moments ARRAY<DOUBLE>",
        )
        value_counts = self._summarised(
            median_ball, _count_axis_values, "axis LONG, value DOUBLE, n LONG"
        )
        medians = (
            _quantiles_from_counts(value_counts, [*_SEARCH_KEY, "axis"], 0.5)
            .groupBy(_SEARCH_KEY)
            .agg(
                *aliased_columns(centre="sort_array(collect_list((axis, value))).value")
            )
            .withColumn("whitening", lit(np.eye(self._n_dimensions).tolist()))
        )
        initial_estimates = (
            self._solved(block_moments, 1).select(medians.columns).union(medians)
        )
        return with_expr_columns(
            initial_estimates, log_determinant="double('Infinity')"
        )

    def _summarised(
        self, searches: DataFrame, aggregator: BlockAggregator, schema: str
    ) -> DataFrame:
        """Pair each search with every block of its group and apply `aggregator` to each pair."""
        n_dimensions = self._n_dimensions

        def aggregate_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, search in enumerate(batch.drop_columns("points").to_pylist()):
                    points = (
                        batch["points"][i].values.to_numpy().reshape(-1, n_dimensions)
                    )
                    result = pa.record_batch(
                        aggregator(np.round(points * GRID) / GRID, search)
                    )
                    for name in _SEARCH_KEY:
                        result = result.append_column(
                            name, pa.repeat(batch[name][i], len(result))
                        )
                    yield result

        with_block_counts = searches.join(
            broadcast_if_small(self._groups, self._n_blocks), "group"
        )
        block_searches = with_expr_columns(
            with_block_counts, block="explode(sequence(0L, n_blocks - 1))"
        )
        # Scale the row count, since one estimate is as large as several ordinary rows.
        block_searches = broadcast_if_small(
            block_searches, self._n_blocks * n_dimensions
        )
        joined = self._rows.join(block_searches, ["group", "block"])
        return joined.mapInArrow(
            aggregate_batches, f"{schema}, group STRING, start INT"
        )

    def _solved(self, block_moments: DataFrame, fraction: float) -> DataFrame:
        """Sum the per-block `moments` and compute an estimate for each search."""
        size = self._n_dimensions + 1
        factor = consistency_factor(fraction, size - 1)
        tril_indices = np.tril_indices(size)

        def solve_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                moments = np.zeros((len(batch), size, size))
                moments[:, *tril_indices] = batch["moments"].to_pylist()
                means = moments / moments[:, :1, :1]
                centre = means[:, 1:, 0]
                covariance = means[:, 1:, 1:] - centre[:, :, None] * centre[:, None, :]
                # Only the lower triangle is populated, which is all that `cholesky` reads.
                lower = np.linalg.cholesky(factor * covariance + np.eye(size - 1))
                estimates = {
                    "centre": centre.tolist(),
                    "whitening": np.linalg.inv(lower).tolist(),
                    "log_determinant": 2 * np.log(lower.diagonal(0, 1, 2)).sum(axis=1),
                }
                yield pa.record_batch(
                    {name: batch[name] for name in _SEARCH_KEY} | estimates
                )

        sums_sql = ", ".join(f"sum(moments[{n}])" for n in range(len(tril_indices[0])))
        total_moments = block_moments.groupBy(_SEARCH_KEY).agg(
            *aliased_columns(moments=f"array({sums_sql})")
        )
        return total_moments.mapInArrow(
            solve_batches, f"group STRING, start INT, {_ESTIMATE_SCHEMA}"
        )


def _quantiles_from_counts(
    counts: DataFrame, key: list[str], quantile: float
) -> DataFrame:
    """Return, per key, the smallest `value` whose cumulative share of `n` reaches `quantile`."""
    partition_sql = f"PARTITION BY {', '.join(key)}"
    reached_sql = f"sum(n) OVER ({partition_sql} ORDER BY value) >= {quantile} * sum(n) OVER ({partition_sql})"
    histogram = counts.groupBy(*key, "value").agg(*aliased_columns(n="sum(n)"))
    upper_tail = with_expr_columns(histogram, reached=reached_sql).where("reached")
    return upper_tail.groupBy(key).agg(*aliased_columns(value="min(value)"))


def _quantize_distances(squared_distances: np.ndarray | float) -> np.ndarray:
    return np.ceil(np.log2(1 + squared_distances) * LEVELS_PER_OCTAVE).astype(np.int64)


def _compute_distance_levels(points: np.ndarray, search: dict) -> np.ndarray:
    whitened = (points - search["centre"]) @ np.transpose(search["whitening"])
    return _quantize_distances((whitened**2).sum(axis=1))


def _count_distance_levels(points: np.ndarray, search: dict) -> dict[str, np.ndarray]:
    levels, counts = np.unique(
        _compute_distance_levels(points, search), return_counts=True
    )
    return {"value": levels, "n": counts}


def _count_axis_values(points: np.ndarray, _search: dict) -> dict[str, np.ndarray]:
    values, counts = zip(
        *(np.unique(column, return_counts=True) for column in points.T)
    )
    axes = np.repeat(np.arange(len(values)), list(map(len, values)))
    return {"axis": axes, "value": np.concatenate(values), "n": np.concatenate(counts)}


def _compute_moments(points: np.ndarray) -> dict[str, list]:
    """Return the point count, sums and sums of products, packed as one lower triangle."""
    augmented = np.column_stack([np.ones(len(points)), points])
    return {"moments": [(augmented.T @ augmented)[np.tril_indices(augmented.shape[1])]]}
