"""Bar version history (SCD Type 2), built from feed records that change a bar's values."""

from datetime import datetime

from pyspark.sql import DataFrame

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.operators.keyed import keep_last, hint_shuffle_join
from barmill.runtime import materialize
from barmill.sources.tables import BAR_KEY, NUMERIC_COLUMNS

SEGMENT_SIZE = 1 << 20

_SEGMENT_WINDOW = "PARTITION BY symbol, tradedate, stretch ORDER BY ingest_seq"
_FULL_SEGMENT_WINDOW = (
    f"{_SEGMENT_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)
_CROSS_SEGMENT_WINDOW = "PARTITION BY symbol, tradedate ORDER BY stretch"


def merge_versions(
    current: DataFrame, updates: DataFrame, segment_size: int = SEGMENT_SIZE
) -> DataFrame:
    """Merge `updates` into the `current` bar versions, closing any that are superseded.

    A record starts a new version if it is the first for its bar or differs from the previous one.
    The index is updated throughout the day, so the number of records per bar is unbounded. To
    handle this skew, records are compared within segments of `ingest_seq` (the `stretch` column),
    and only one row per segment enters the cross-segment window.
    """
    incoming = with_expr_columns(updates, valid_from="received_at", version_no="1")
    combined = current.unionByName(incoming, allowMissingColumns=True).select(
        *BAR_KEY,
        "ingest_seq",
        "valid_from",
        *aliased_columns(
            n_earlier="version_no - 1",
            numbers=f"struct({', '.join(NUMERIC_COLUMNS)})",
            stretch=f"ingest_seq DIV {segment_size}",
        ),
    )
    changes = with_expr_columns(
        combined, same=f"numbers <=> lag(numbers) OVER ({_SEGMENT_WINDOW})"
    ).where("NOT same")
    segment_versions = materialize(
        with_expr_columns(
            changes.drop("same"),
            place=f"row_number() OVER ({_SEGMENT_WINDOW})",
            valid_to=f"lead(valid_from) OVER ({_SEGMENT_WINDOW})",
            n_places=f"count(*) OVER ({_FULL_SEGMENT_WINDOW})",
            last_numbers=f"last(numbers) OVER ({_FULL_SEGMENT_WINDOW})",
        )
    )
    joined = segment_versions.join(
        hint_shuffle_join(
            _compute_segment_boundaries(segment_versions.where("place = 1"))
        ),
        [*BAR_KEY, "stretch"],
    )
    return joined.where("place > n_repeated").select(
        *BAR_KEY,
        *aliased_columns(version_no="int(place + shift)"),
        "ingest_seq",
        "valid_from",
        *aliased_columns(valid_to="IF(place < n_places, valid_to, next_start)"),
        "numbers.*",
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest version of each bar received at or before `as_of` (UTC)."""
    received = history.where(f"valid_from <= TIMESTAMP_NTZ'{as_of.isoformat()}'")
    return keep_last(received, BAR_KEY, "version_no")


def _compute_segment_boundaries(first_rows: DataFrame) -> DataFrame:
    """Compute each segment's leading-duplicate flag, version offset and next version start time."""
    duplicate_flag = (
        f"int(numbers <=> lag(last_numbers) OVER ({_CROSS_SEGMENT_WINDOW}))"
    )
    first_valid_from = "IF(n_repeated = 0, valid_from, valid_to)"
    return with_expr_columns(first_rows, n_repeated=duplicate_flag).select(
        *BAR_KEY,
        "stretch",
        "n_repeated",
        *aliased_columns(
            shift=f"sum(n_earlier + n_places - n_repeated) OVER ({_CROSS_SEGMENT_WINDOW}) - n_places",
            next_start=f"lead({first_valid_from}) IGNORE NULLS OVER ({_CROSS_SEGMENT_WINDOW})",
        ),
    )
