"""SQL window expressions over each symbol's bars.

A symbol has one bar per date, so a window partition holds at most a few thousand rows regardless
of table size: bar tables grow by adding symbols. All expressions share the same partitioning and
ordering, so a query needs only one shuffle and one sort however many of them it uses.
"""

SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY tradedate"
BAR_NUMBER = f"row_number() OVER ({SYMBOL_WINDOW})"

# Steps that map column names to SQL expressions; a step may reference columns from earlier steps.
# Put window expressions in steps one and three so indicators computed together share window passes.
Indicator = tuple[dict[str, str], ...]


def lag_expr(value: str, offset: int = 1) -> str:
    """Return the value `offset` bars earlier, regardless of date gaps; null at the series start."""
    return f"lag({value}, {offset}) OVER ({SYMBOL_WINDOW})"


def later(value: str, offset: int = 1) -> str:
    """Return the value `offset` bars later; null at the series end."""
    return f"lead({value}, {offset}) OVER ({SYMBOL_WINDOW})"


def rolling_agg(agg_expr: str, window_size: int, skip: int = 0) -> str:
    """Aggregate over up to `window_size` bars, ending `skip` bars before the current one."""
    frame = f"ROWS BETWEEN {skip + window_size - 1} PRECEDING AND {skip} PRECEDING"
    return f"{agg_expr} OVER ({SYMBOL_WINDOW} {frame})"


def rolling_sum(int_value: str, window_size: int, skip: int = 0) -> str:
    """Sum integer values over the `rolling_agg` frame; 0 if it contains none.

    Each frame is summed independently. Subtracting cumulative sums would be cheaper, but a single
    extreme outlier would then reduce the precision of all later sums.
    """
    return f"coalesce({rolling_agg(f'sum({int_value})', window_size, skip)}, 0)"


def rolling_count(value: str, window_size: int, skip: int = 0) -> str:
    """Count the non-null values in the `rolling_agg` frame."""
    return rolling_agg(f"count({value})", window_size, skip)


def sum_over_prior_days(value: str, days: int | None) -> str:
    """Sum over the `days` calendar days before the current bar, or all prior days if None."""
    frame = f"RANGE BETWEEN {'UNBOUNDED' if days is None else days} PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum({value}) OVER ({SYMBOL_WINDOW} {frame}), 0)"
