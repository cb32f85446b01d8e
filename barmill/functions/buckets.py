"""Hash bucketing of large monthly partitions by symbol, so small updates rewrite little data.

A month's bucket count depends on its row count and is always a power of two. A symbol's hash slot
(`HASH_SLOT_SQL`) therefore determines its bucket in every month, and a growing month is only
rebucketed when it doubles in size.
"""

from collections.abc import Mapping

from barmill.functions.formulas import is_in

MAX_BUCKETS = 1024
HASH_SLOT_SQL = f"int(pmod(xxhash64(symbol), {MAX_BUCKETS}))"

# Bucket count by month, for months with more than one bucket
BucketLayout = Mapping[int, int]
# Either a whole month or a (month, bucket) pair
Partition = int | tuple[int, int]


def get_bucket_count(n_rows: int, rows_per_bucket: int) -> int:
    """Return the bucket count that keeps each bucket at or below roughly `rows_per_bucket` rows."""
    return min(1 << (max(n_rows - 1, 0) // rows_per_bucket).bit_length(), MAX_BUCKETS)


def bucket_expr(month: str, layout: BucketLayout) -> str:
    """Return SQL that assigns a row to a bucket within its month by hashing `symbol`."""
    cases = " ".join(
        f"WHEN {is_in(month, (m for m in layout if layout[m] == n))} THEN {HASH_SLOT_SQL} % {n}"
        for n in sorted(set(layout.values()))
    )
    return f"CASE {cases} ELSE 0 END" if cases else "0"


def in_partitions(partitions: frozenset[Partition] | set[int]) -> str:
    """Return a SQL predicate on `month` and `bucket` that matches the given partitions."""
    months = (part for part in partitions if isinstance(part, int))
    bucket_keys = (
        part[0] * MAX_BUCKETS + part[1]
        for part in partitions
        if isinstance(part, tuple)
    )
    return f"({is_in('month', months)} OR {is_in(f'month * {MAX_BUCKETS} + bucket', bucket_keys)})"
