"""Data quality checks that report violations. With `strict`, each raises `CheckFailed` if it finds any."""

from collections import defaultdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.defaults import HISTORY_START, RUN_TIME
from tillhouse.functions.utc import timestamp_literal
from tillhouse.operators.relational import (
    count_rows,
    sum_by_part,
    sum_by_label,
    union_all,
)
from tillhouse.operators.rules import (
    RULES,
    rule_violation_sql,
    count_references,
    fail_on_rows,
    find_duplicates,
)
from tillhouse.sources import schema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Source, open_shop


def _enforce_if_strict(
    report: DataFrame, strict: bool, message: str, violated: str = "violations > 0"
) -> DataFrame:
    if strict:
        fail_on_rows(report.where(violated), message)
    return report


def check_orphans(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Count the total and orphaned references for each foreign key."""
    shop = open_shop(spark, source)
    check_names = []
    refs_by_parent = defaultdict(list)
    for table in schema.RELATIONAL_TABLES:
        df = shop.table(table.name).selectExpr("*", "1L AS n_checked")
        if table.redelivered:
            # Deduplicate the largest table in a single pass shared by all its foreign key checks.
            grouped = df.groupBy(
                *(field.name for field in table.fields if field.parent)
            )
            df = materialize(
                grouped.agg(expr(f"count(DISTINCT {table.key}) AS n_checked")),
                "foreign-keys",
            )
        for name, field, value_expr in table.all_fields():
            if field.parent:
                check_names.append(name)
                refs_by_parent[field.parent].append(
                    df.selectExpr(f"'{name}' AS check_name", value_expr, "n_checked")
                )
    ref_counts = [
        count_references(
            union_all(child_dfs), shop.table(parent), schema.TABLES[parent].key
        )
        for parent, child_dfs in refs_by_parent.items()
    ]
    return _enforce_if_strict(
        sum_by_label(union_all(ref_counts), "check_name", check_names),
        strict,
        "References lack their parent",
    )


def check_unique(
    spark: SparkSession, source: Source, strict: bool = False, keys: bool = False
) -> DataFrame:
    """Count the duplicated values and extra rows for each column that should be unique.

    Set `keys` to also check primary keys, which the load already enforces.
    """
    shop = open_shop(spark, source)
    values_by_check = {
        name: shop.table(table.name).selectExpr(value_expr)
        for table in (*schema.RELATIONAL_TABLES, schema.SPECS)
        for name, field, value_expr in table.all_fields()
        if field.unique or keys and field is table.fields[0]
    }
    values_by_check["carts.cart_items.sku"] = shop.carts.selectExpr(
        "cart_id", "explode(cart_items.sku) AS sku"
    )
    duplicates = {
        name: find_duplicates(df).selectExpr(
            "1L AS violations", "count - 1 AS extra_rows"
        )
        for name, df in values_by_check.items()
    }
    return _enforce_if_strict(
        sum_by_part(duplicates, "check_name"), strict, "Unique values repeat"
    )


def check_domains(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Count the violating rows per table and rule type. Each table is scanned once."""
    shop = open_shop(spark, source)

    def find_violations(table: schema.Table) -> DataFrame:
        flag_exprs = (
            f"int({rule_violation_sql(table, rule)}) AS {rule}" for rule in RULES
        )
        flags = shop.table(table.name).selectExpr(table.key, *flag_exprs)
        violations = flags.where(f"greatest({', '.join(RULES)}) > 0")
        return (violations.distinct() if table.redelivered else violations).drop(
            table.key
        )

    totals = sum_by_part(
        {table.name: find_violations(table) for table in schema.RELATIONAL_TABLES},
        "table_name",
    )
    report = totals.unpivot("table_name", list(RULES), "rule", "violations")
    return _enforce_if_strict(report, strict, "Rows break the schema's rules")


def check_order_totals(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return orders whose total doesn't reconcile, or whose lines are unpriced or don't sum to the subtotal.

    Lines are valued at current prices.
    """
    shop = open_shop(spark, source)
    line_totals = (
        shop.order_items.join(shop.variants.select("sku", "price"), "sku", "left")
        .groupBy("order_id")
        .agg(
            expr("sum(price * quantity) AS amount"),
            expr("count_if(price IS NULL) AS n_unpriced"),
        )
    )
    differences = shop.orders.join(line_totals, "order_id", "left").selectExpr(
        "order_id",
        "CAST(total_amount - subtotal_amount - tax_amount - shipping_fee AS decimal(20,2)) AS total_gap",
        "CAST(coalesce(amount, 0) AS decimal(20,2)) AS lines_amount",
        "CAST(subtotal_amount - coalesce(amount, 0) AS decimal(20,2)) AS subtotal_gap",
        "coalesce(n_unpriced, 0) AS n_unpriced",
    )
    violations = differences.where(
        "total_gap != 0 OR subtotal_gap != 0 OR n_unpriced > 0"
    )
    return _enforce_if_strict(
        violations, strict, "Order amounts don't add up", violated="true"
    )


def check_return_quantities(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Find order lines with more units returned than ordered, or with a return recorded against a different order.

    Rejected returns are excluded because no units are taken back.
    """
    shop = open_shop(spark, source)
    returns = shop.return_items.where("status IS DISTINCT FROM 'rejected'").selectExpr(
        "order_item_id", "order_id AS return_order_id", "quantity AS returned"
    )
    returns_per_line = (
        shop.order_items.join(returns, "order_item_id")
        .groupBy("order_item_id", "order_id", expr("quantity AS qty_ordered"))
        .agg(
            expr("sum(returned) AS qty_returned"),
            expr("count_if(return_order_id != order_id) AS n_misfiled"),
        )
    )
    violations = returns_per_line.where("qty_returned > qty_ordered OR n_misfiled > 0")
    return _enforce_if_strict(
        violations, strict, "Returns don't fit their order lines", violated="true"
    )


def check_spec_skus(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return the spec documents whose SKU is missing or not in the catalog."""
    shop = open_shop(spark, source)
    unmatched_specs = shop.specs.join(shop.variants, "sku", "anti").selectExpr(
        "doc_id", "sku", "if(sku != '', 'unknown_sku', 'no_sku') AS problem"
    )
    return _enforce_if_strict(
        unmatched_specs, strict, "Spec documents have no variant", violated="true"
    )


def check_chronology(
    spark: SparkSession,
    source: Source,
    start: date = HISTORY_START,
    end: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Count timestamps that fall outside the range [`start`, `end`) or are out of chronological order."""
    shop = open_shop(spark, source)
    order_dates = shop.orders.select("order_id", "order_date")
    sessions = shop.sessions.selectExpr(
        "session_id", "created_at AS started_at", "expires_at"
    )
    shipments = shop.orders.selectExpr("order_date", "inline(shipments)")

    def filter_outside_window(df: DataFrame, time_col: str) -> DataFrame:
        return df.where(
            (col(time_col) < timestamp_literal(start))
            | (col(time_col) >= timestamp_literal(end))
        )

    outside_session_df = shop.events.join(sessions, "session_id").where(
        "created_at < started_at OR created_at > expires_at"
    )
    violations = {
        "event_outside_window": filter_outside_window(shop.events, "created_at")
        .select("event_id")
        .distinct(),
        "order_outside_window": filter_outside_window(shop.orders, "order_date"),
        "event_outside_session": outside_session_df.select("event_id").distinct(),
        "session_ends_before_start": sessions.where("expires_at < started_at"),
        "paid_before_order": shop.orders.where("paid_at < order_date"),
        "payment_before_order": shop.payments.join(order_dates, "order_id").where(
            "created_at < order_date"
        ),
        "return_before_order": shop.return_items.join(order_dates, "order_id").where(
            "created_at < order_date"
        ),
        "shipped_before_order": shipments.where("shipped_at < order_date"),
        "delivered_before_shipped": shipments.where("delivered_at < shipped_at"),
    }
    return _enforce_if_strict(
        count_rows(violations, "check_name", "violations"),
        strict,
        "Times are impossible",
    )
