"""Allocate stock at checkout and compute the resulting stock levels.

Allocation is not a running sum. A rejected line consumes no stock, so with a stock of 3 the
requests 2, 2, 1 are accepted, rejected, accepted. Processing a SKU's queue in one task would not
scale for a best seller, so large stocks are allocated by distributed prefix scans, each of which at
least halves them. A small stock can fill only a bounded number of lines, which are folded in an array.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.ordered import top_per_group, with_exclusive_prefix_sum
from tillhouse.operators.relational import join_summary, union_all
from tillhouse.sources.scratch import materialize_with_aggregate

SMALL_STOCK = 256


def allocate(
    lines: DataFrame,
    variants: DataFrame,
    order: Sequence[str] = ("checkout_ts", "cart_id"),
    small_stock_limit: int = SMALL_STOCK,
) -> DataFrame:
    """Add `accepted` to lines with a positive `quantity`, allocating stock in FIFO order without partial fills.

    `order` lists non-null sort columns that uniquely identify lines within a SKU.
    Lines for unknown SKUs or SKUs without a stock record are rejected.
    """
    line_key = ["sku", *order]
    opening_stock = variants.selectExpr("sku", "bigint(qty_available) AS stock")
    lines_with_stock = lines.select(*line_key, "quantity").join(opening_stock, "sku")
    pending, max_stock = materialize_with_aggregate(
        lines_with_stock.where("quantity <= stock"), "waiting-lines", "max(stock)"
    )

    accepted_dfs, small_stock_dfs = [], []
    while (max_stock or 0) > small_stock_limit:
        small_stock_dfs.append(pending.where(f"stock <= {small_stock_limit}"))
        allocation, max_stock = materialize_with_aggregate(
            _allocate_half_stock(pending.where(f"stock > {small_stock_limit}"), order),
            "served-lines",
            "max(if(is_served, NULL, stock))",
        )
        accepted_dfs.append(allocation.where("is_served").select(*line_key))
        pending = allocation.where("NOT is_served").drop("is_served")
    accepted_dfs.append(
        _allocate_small_stock(
            union_all([*small_stock_dfs, pending]), order, small_stock_limit
        )
    )

    accepted = union_all(accepted_dfs).selectExpr("*", "true AS accepted")
    return lines.join(accepted, line_key, "left").selectExpr(
        *lines.columns, "coalesce(accepted, false) AS accepted"
    )


def _allocate_half_stock(pending: DataFrame, order: Sequence[str]) -> DataFrame:
    """Allocate each SKU's stock to its pending lines in order, until less than half of it remains.

    A line is small if it requests at most half the stock. Before the first small line that
    does not fit, or the first large one that does, exactly the small lines are accepted, so their
    running sum equals the stock consumed. Returns the accepted lines, and the later ones that may
    still fit, with the remaining stock.
    """
    is_small = "2 * quantity <= stock"
    cumulative = with_exclusive_prefix_sum(
        pending, ["sku"], order, f"if({is_small}, quantity, 0)", "used"
    )
    candidates = cumulative.selectExpr(
        "*", f"struct({', '.join(order)}) AS turn", "used + quantity <= stock AS fits"
    )
    cutoffs = (
        candidates.where(f"fits != ({is_small})")
        .groupBy("sku")
        .agg(
            expr("min(turn) AS stop"),
            expr("min_by(stock - used - if(fits, quantity, 0), turn) AS rest"),
        )
    )
    return (
        join_summary(candidates, cutoffs, ["sku"], "left")
        .where("if(turn > stop, quantity <= rest, fits)")
        .selectExpr(
            "sku",
            *order,
            "quantity",
            "rest AS stock",
            "stop IS NULL OR turn <= stop AS is_served",
        )
    )


def _allocate_small_stock(
    pending: DataFrame, order: Sequence[str], small_stock_limit: int
) -> DataFrame:
    """Return the accepted lines for SKUs whose stock is at most `small_stock_limit`.

    Once a line is rejected, so are all later lines with the same quantity. Only the first
    stock / quantity lines of each quantity are therefore candidates: about stock * ln(stock) in total.
    """
    order_by = ", ".join(order)
    candidates = top_per_group(
        pending, ["sku", "quantity"], order_by, small_stock_limit
    ).where("position * quantity <= stock")
    queue_expr = expr(
        f"sort_array(collect_list(struct({order_by}, quantity))) AS queue"
    )
    queues = candidates.groupBy("sku", "stock").agg(queue_expr)
    accepted_sql = """
        aggregate(queue, named_struct('rest', stock, 'served', slice(queue, 1, 0)),
                  (so_far, line) -> if(line.quantity > so_far.rest, so_far,
                                       named_struct('rest', so_far.rest - line.quantity,
                                                    'served', array_append(so_far.served, line)))).served
    """
    return queues.selectExpr("sku", f"inline({accepted_sql})").drop("quantity")


def units_per_sku(lines: DataFrame) -> DataFrame:
    """Return the total quantity for each SKU."""
    return (
        lines.where("sku IS NOT NULL")
        .groupBy("sku")
        .agg(expr("sum(quantity) AS quantity"))
    )


def deduct_sold_stock(variants: DataFrame, sold: DataFrame) -> DataFrame:
    """Subtract `sold` quantities from each variant's `qty_available`. Assumes the stock covers the sold lines."""
    remaining_qty = expr("qty_available - coalesce(quantity, 0)").cast(
        variants.schema["qty_available"].dataType
    )
    return (
        variants.join(units_per_sku(sold), "sku", "left")
        .withColumn("qty_available", remaining_qty)
        .drop("quantity")
    )


def add_received_stock(stock_levels: DataFrame, received: DataFrame) -> DataFrame:
    """Add `received` quantities to the stock levels, flooring the result at zero. Other SKUs are unchanged, even if null."""
    updated_qty = expr(
        "if(quantity IS NULL, qty_available, greatest(coalesce(qty_available, 0) + quantity, 0))"
    )
    return (
        stock_levels.join(units_per_sku(received), "sku", "left")
        .withColumn("qty_available", updated_qty)
        .drop("quantity")
    )


def compute_closing_stock(
    variants: DataFrame, sold: DataFrame, restocked: DataFrame
) -> DataFrame:
    """Compute closing stock for each variant with a stock record, from `sold` and `restocked` (sku, quantity) rows.

    Movements are netted before the result is floored at zero, so their order does not
    matter. A SKU with no net movement keeps its opening value, even if it is negative.
    """
    movements = (
        union_all(
            [
                sold.selectExpr("sku", "quantity AS sold"),
                restocked.selectExpr("sku", "quantity AS restocked"),
            ]
        )
        .groupBy("sku")
        .agg(expr("sum(sold) AS qty_sold"), expr("sum(restocked) AS qty_restocked"))
    )
    opening_stock = variants.where("qty_available IS NOT NULL").withColumnRenamed(
        "qty_available", "qty_opening"
    )
    stock_with_movements = opening_stock.join(movements, "sku", "left").fillna(
        0, ["qty_sold", "qty_restocked"]
    )
    closing_stock = stock_with_movements.selectExpr(
        "sku",
        "qty_opening",
        "qty_sold",
        "qty_restocked",
        """CASE WHEN qty_sold = qty_restocked THEN qty_opening
                ELSE greatest(qty_opening - qty_sold + qty_restocked, 0) END AS qty_available""",
        "qty_reserved",
    )
    return closing_stock.selectExpr("*", "qty_available > 0 AS in_stock")
