"""Customer view and search activity. Passing `user_id` pushes a single-customer filter down to the scan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tillhouse.defaults import REPORT_DATE
from tillhouse.functions.json_text import members
from tillhouse.functions.utc import utc_hour
from tillhouse.operators import events
from tillhouse.operators.relational import filter_by_user
from tillhouse.sources.schema import EVENTS
from tillhouse.sources.shop import Source, open_shop
from tillhouse.sources.store import open_store

# Inclusive UTC hour range of each daypart. All other hours are Night.
DAYPARTS = {"Morning": (6, 11), "Evening": (12, 17)}


def last_viewed(
    spark: SparkSession,
    source: Source,
    user_id: int | None = None,
    n: int = 5,
    months: int | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return each user's latest `n` views of known products, ranked newest first by `position`.

    If set, `months` limits the views to a lookback window ending on the report date.
    """
    shop = open_shop(spark, source)
    end_date = f"DATE '{report_date}'"
    event_log = (
        shop.events
        if months is None
        else shop.on_days(
            EVENTS.name, f"add_months({end_date}, {-int(months)})", end_date
        )
    )
    views = filter_by_user(events.filter_sku_views(event_log), user_id)
    known_skus = shop.sku_products.join(shop.products, "product_id", "semi")
    # Join names and long descriptions after the top-n filter, so only the remaining rows carry them.
    return (
        events.latest_views(views.join(known_skus, "sku"), n)
        .join(shop.users, "user_id")
        .join(shop.products, "product_id")
        .select(
            "user_id",
            "position",
            "first_name",
            "last_name",
            "sku",
            "name",
            "brand",
            "description",
        )
    )


def search_terms_by_daypart(
    spark: SparkSession, source: Source, user_id: int | None = None
) -> DataFrame:
    """Count each user's searches by term and daypart, most frequent first."""
    searches = filter_by_user(open_shop(spark, source).events, user_id).where(
        "event_type = 'search' AND user_id IS NOT NULL"
    )
    when_clauses = " ".join(
        f"WHEN hour BETWEEN {start} AND {end} THEN '{name}'"
        for name, (start, end) in DAYPARTS.items()
    )
    return (
        searches.withColumns(
            {
                "search_term": members("metadata_json")["term"],
                "hour": utc_hour("created_at"),
            }
        )
        .groupBy(
            "user_id",
            "search_term",
            expr(f"CASE {when_clauses} ELSE 'Night' END AS time_of_day"),
        )
        .agg(expr("count(DISTINCT event_id) AS search_count"))
        .orderBy("user_id", desc("search_count"), "search_term", "time_of_day")
    )


def recent_views(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite each user's stored list of viewed SKUs and return the full lists, newest view first.

    The lists are sorted and stored in pages of bounded size. Pages are concatenated only in the
    returned DataFrame, so prefer the stored pages when populating a cache.
    """
    pages = events.paginate_views(
        events.filter_sku_views(open_shop(spark, source).events)
    )
    return (
        open_store(spark, target)
        .replace("recent_views", pages)
        .groupBy("user_id", "cache_key")
        .agg(expr("flatten(sort_array(collect_list(struct(page, skus))).skus) AS skus"))
    )


def user_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's address, devices, last used device and last activity timestamp."""
    shop = open_shop(spark, source)
    devices = (
        shop.sessions.where("device_id IS NOT NULL")
        .select("user_id", "device_id")
        .distinct()
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(device_id)) AS device_ids"))
    )
    return (
        shop.users.join(devices, "user_id", "left")
        .join(events.latest_user_activity(shop.events), "user_id", "left")
        .selectExpr(
            "user_id",
            "address.*",
            "coalesce(device_ids, array()) AS device_ids",
            "device_id AS last_device_id",
            "last_active_at",
        )
    )
