"""Clickstream operators. Rows sharing an `event_id` are identical, so `distinct` deduplicates any projection with it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer

from tillhouse.functions.json_text import member_names, with_members
from tillhouse.functions.utc import format_iso_timestamp
from tillhouse.operators.ordered import with_row_number

NEWEST_FIRST = "created_at DESC NULLS LAST, event_id DESC"
VIEWS_PER_PAGE = 1000
# Cache key template for a user's list of viewed SKUs.
RECENT_VIEWS_KEY = "user:%d:recent_views"


def first_events_by_id(events: DataFrame, limit: int | None) -> DataFrame:
    """Return the `limit` events with the lowest ids, numbered from 1 in `position`; 0 or None keeps all."""
    if not limit:
        return with_row_number(events.distinct(), [], ["event_id"], "position")
    numbered = with_row_number(
        _scan_lowest_id_range(events, limit).distinct(), [], ["event_id"], "position"
    )
    return numbered.where(f"position <= {int(limit)}")


def _scan_lowest_id_range(events: DataFrame, n_events: int) -> DataFrame:
    """Filter to a range from the lowest id, widened until it holds `n_events`, so the scan can skip other files.

    `orderBy().limit()` would send that many rows from every file to one task.
    """
    min_id, max_id = events.selectExpr("min(event_id)", "max(event_id)").first()
    range_size = 2 * n_events
    while min_id is not None and min_id + range_size < max_id:
        events_in_range = events.where(col("event_id") <= min_id + range_size)
        if events_in_range.select("event_id").distinct().count() >= n_events:
            return events_in_range
        range_size *= 32
    return events


def with_search_term(events: DataFrame) -> DataFrame:
    """Replace the metadata with the search `term`. Clients have sent it under three keys, which are tried in order."""
    term = F.expr("coalesce(members['query'], members['term'], members['q'])")
    return (
        with_members(events, "metadata_json")
        .withColumn("term", term)
        .drop("members", "metadata_json")
    )


def explode_metadata(events: DataFrame) -> DataFrame:
    """Return one row per event and metadata key. Text that is not a JSON object is preserved under the key `raw`."""
    parsed = with_members(
        events.select("event_id", "created_at", "metadata_json").distinct(),
        "metadata_json",
    )
    normalized = parsed.select(
        "event_id",
        format_iso_timestamp("created_at").alias("ts"),
        F.expr(
            "if(metadata_json IS NULL, NULL, coalesce(members, map('raw', metadata_json))) AS members"
        ),
    )
    exploded = normalized.withColumn("member", explode_outer(member_names("members")))
    return exploded.selectExpr("event_id", "ts", "member", "members[member] AS value")


def encode(df: DataFrame, *metadata_columns: str) -> DataFrame:
    """Build event log rows, serializing `metadata_columns` to compact JSON. Null fields are omitted."""
    payload = (
        f"to_json(struct({', '.join(metadata_columns)}), map('ignoreNullFields', 'true'))"
        if metadata_columns
        else "'{}'"
    )
    return df.selectExpr(
        "user_id",
        "session_id",
        "device_id",
        "event_type",
        "sku",
        f"{payload} AS metadata_json",
        "created_at",
    )


def filter_sku_views(events: DataFrame) -> DataFrame:
    """Filter to the view events that have both a user and a SKU."""
    views = events.where(
        "event_type = 'view' AND user_id IS NOT NULL AND sku IS NOT NULL"
    )
    return views.select("user_id", "created_at", "event_id", "sku")


def latest_views(views: DataFrame, n: int) -> DataFrame:
    """Return each user's `n` latest views, ranked in `position`. Duplicates tie, so the limit applies pre-shuffle."""
    position = F.expr(
        f"dense_rank() OVER (PARTITION BY user_id ORDER BY {NEWEST_FIRST})"
    )
    return (
        views.withColumn("position", position).where(f"position <= {int(n)}").distinct()
    )


def paginate_views(views: DataFrame, page_size: int = VIEWS_PER_PAGE) -> DataFrame:
    """Paginate each user's full history of viewed SKUs to keep row size bounded.

    The newest view comes first, on page 0, and views without a timestamp come last.
    """
    sort_keys = {
        "is_undated": "created_at IS NULL",
        "age": "-unix_micros(created_at)",
        "id_age": "~event_id",
    }
    keyed = views.distinct().selectExpr(
        "user_id", "sku", *(f"{expr} AS {name}" for name, expr in sort_keys.items())
    )
    numbered = with_row_number(keyed, ["user_id"], list(sort_keys), "place", start=0)
    return numbered.groupBy(
        "user_id", F.expr(f"place div {int(page_size)} AS page")
    ).agg(
        F.expr(f"format_string('{RECENT_VIEWS_KEY}', user_id) AS cache_key"),
        F.expr("sort_array(collect_list(struct(place, sku))).sku AS skus"),
    )


def latest_user_activity(events: DataFrame) -> DataFrame:
    """Return each user's latest event time and type, and their latest non-null session and device ids.

    Max aggregations are insensitive to ordering and duplicates, so this also works on a stream.
    """

    def build_latest_value_expr(column: str) -> str:
        return f"max_by({column}, struct(created_at, event_id)) FILTER (WHERE {column} IS NOT NULL)"

    return (
        events.where("user_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.expr("max(created_at) AS last_active_at"),
            F.expr(f"{build_latest_value_expr('event_type')} AS last_event_type"),
            F.expr(f"{build_latest_value_expr('session_id')} AS session_id"),
            F.expr(f"{build_latest_value_expr('device_id')} AS device_id"),
        )
    )
