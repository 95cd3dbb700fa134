"""Jobs that transform the event log."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import events
from tillhouse.operators.carts import stored_cart_events
from tillhouse.sources.shop import Source, open_shop


def first_events(
    spark: SparkSession, source: Source, limit: int | None = 5000
) -> DataFrame:
    """Return the first `limit` events by ID, numbered in `position`, for a quick test run. 0 or None returns all."""
    limited_events = events.first_events_by_id(open_shop(spark, source).events, limit)
    return limited_events.selectExpr(
        "event_id", "position", "* EXCEPT (event_id, position)"
    )


def normalize_events(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each event's metadata into one row per key-value pair. Unparseable payloads are kept as `raw`."""
    return events.explode_metadata(open_shop(spark, source).events)


def encode_events(spark: SparkSession, source: Source) -> DataFrame:
    """Derive cart add and checkout events from stored carts to backfill the event log. IDs are not assigned yet."""
    shop = open_shop(spark, source)
    return events.encode(
        stored_cart_events(shop.carts, shop.sessions), "qty", "channel"
    )
