"""The pipeline from cart events to orders, shared by the back office jobs."""

from functools import cached_property

from pyspark.sql import Column, DataFrame

from tillhouse.operators import carts, orders, stock
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Shop


class BookingPipeline:
    """Convert a shop's cart events to orders. Each step is evaluated on first access and memoized.

    `is_due` optionally filters carts by their `checkout_ts` and their session's `expires_at`.
    `activity`, if given, is used instead of computing `cart_activity` from the full event log.
    """

    def __init__(
        self,
        shop: Shop,
        is_due: Column | str = "true",
        activity: DataFrame | None = None,
    ):
        self.shop = shop
        self.is_due = is_due
        self._activity = activity

    @cached_property
    def replay(self) -> carts.CartReplay:
        """Replay cart events. This small subset is materialized in one scan, as the event log is by far the largest table."""
        if self._activity is None:
            self._activity = materialize(
                carts.cart_activity(self.shop.events), "cart-activity"
            )
        return carts.replay(self._activity, self.shop.sessions)

    @cached_property
    def cart_lines(self) -> DataFrame:
        return materialize(self.replay.lines.where(self.is_due), "cart-lines")

    @cached_property
    def allocated(self) -> DataFrame:
        return stock.allocate(carts.checkout_lines(self.cart_lines), self.shop.variants)

    @cached_property
    def order_lines(self) -> DataFrame:
        return orders.order_lines(self.allocated, self.shop.variants)

    @cached_property
    def priced(self) -> DataFrame:
        return orders.price_orders(self.order_lines, self.replay.checkouts)

    def tables(self) -> dict[str, DataFrame]:
        """Return all output tables of the pipeline, keyed by table name."""
        lines = materialize(self.order_lines, "order-lines")
        priced_orders = materialize(
            orders.price_orders(lines, self.replay.checkouts), "priced-orders"
        )
        return {
            "cart": carts.cart_statuses(
                self.cart_lines, lines.selectExpr("order_id AS cart_id", "sku")
            ),
            "cart_items": carts.final_lines(self.cart_lines),
            "orders": orders.order_headers(priced_orders, self.shop.users),
            "order_items": lines.drop("user_id"),
            "payment_transactions": orders.payments(priced_orders),
            "shipments": orders.shipments(priced_orders),
        }
