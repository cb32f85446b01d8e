"""Maintain an SCD Type 2 history of each bar, so past runs can be audited after corrections."""

from barmill.functions.months import month_of
from barmill.operators import versions
from barmill.operators.keyed import broadcast_if_small
from barmill.runtime import materialize_with_metrics
from barmill.sources import feed
from barmill.sources.tables import BAR_KEY, BAR_VERSIONS, FEED
from barmill.sources.warehouse import Warehouse, replace_months

INGEST_WATERMARK_KEY = "bar_versions/ingest_seq"


def load(warehouse: Warehouse, max_ingest_seq: int | None = None) -> bool:
    """Merge new feed rows into the version history, optionally only up to `max_ingest_seq`.

    The `ingest_seq` watermark is published with the versions, and later loads read only rows after
    it, so reruns and restarts add no duplicates. Returns False if there was nothing new.
    """
    feed_df = warehouse.read(FEED)
    if (watermark := warehouse.mark(INGEST_WATERMARK_KEY)) is not None:
        feed_df = feed_df.where(f"ingest_seq > {watermark}")
    if max_ingest_seq is not None:
        feed_df = feed_df.where(f"ingest_seq <= {max_ingest_seq}")
    incoming, metrics = materialize_with_metrics(
        feed.get_valid_versions(feed_df, "received_at"),
        n="count(*)",
        last="max(ingest_seq)",
        months=f"collect_set({month_of('tradedate')})",
    )
    if not metrics["n"]:
        return False
    stored = warehouse.read(BAR_VERSIONS, metrics["months"])
    keys = broadcast_if_small(incoming.select(*BAR_KEY).distinct(), metrics["n"])
    closed = stored.where("valid_to IS NOT NULL")
    current = stored.where("valid_to IS NULL")
    merged = versions.merge_versions(current.join(keys, BAR_KEY, "semi"), incoming)
    history = closed.unionByName(current.join(keys, BAR_KEY, "anti")).unionByName(
        merged
    )
    write = replace_months(BAR_VERSIONS, history, metrics["months"])
    warehouse.publish(write, marks={INGEST_WATERMARK_KEY: metrics["last"]})
    return True
