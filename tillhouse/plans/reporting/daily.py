"""Job that publishes all business reports in a single run."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.defaults import REPORT_DATE
from tillhouse.operators.relational import count_rows
from tillhouse.plans.affinity.baskets import bought_together
from tillhouse.plans.catalog.products import low_stock, product_views
from tillhouse.plans.catalog.specs import category_specs, specs_matching_any
from tillhouse.plans.customers.activity import last_viewed, search_terms_by_daypart
from tillhouse.plans.customers.purchases import (
    avg_days_between_orders,
    customer_recency,
    order_history,
    returned_items,
)
from tillhouse.plans.sales.carts import cart_abandonment, cart_summary
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import Source, open_shop
from tillhouse.sources.store import open_store


def business_report_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    report_date: date = REPORT_DATE,
    user_id: int | None = None,
) -> DataFrame:
    """Publish the thirteen business reports as `REPORT/DATE` tables, and return their row counts.

    A rerun atomically overwrites the reports for that date only. `user_id` filters the
    customer reports to a single customer.
    """
    shop = open_shop(spark, source)
    reports = {
        "last_viewed": partial(last_viewed, user_id=user_id),
        "product_views": product_views,
        "search_terms_by_daypart": partial(search_terms_by_daypart, user_id=user_id),
        "order_history": partial(order_history, user_id=user_id),
        "bought_together": bought_together,
        "cart_summary": cart_summary,
        "returned_items": partial(returned_items, user_id=user_id),
        "category_specs": category_specs,
        "specs_matching_any": specs_matching_any,
        "low_stock": low_stock,
        "avg_days_between_orders": partial(avg_days_between_orders, user_id=user_id),
        "cart_abandonment": partial(cart_abandonment, report_date=report_date),
        "customer_recency": partial(
            customer_recency, user_id=user_id, report_date=report_date
        ),
    }
    with open_store(spark, target).commit("reports") as commit:
        published_dfs = run_concurrently(
            spark,
            lambda name: commit.replace(
                f"{name}/{report_date}", reports[name](spark, shop)
            ),
            reports,
        )
    return count_rows(published_dfs, "report").select(
        "report", lit(report_date).alias("report_date"), "n_rows"
    )
