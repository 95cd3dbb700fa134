"""Generate a small random shop dataset with frequent edge cases allowed by the schemas.

The data has nulls in every nullable column, tied and boundary timestamps, orphaned foreign keys,
and skew: one user, session, SKU and order each account for a third of the rows. All test data is
synthetic, including the emails, the password hashes and the deliberately malformed JSON.
"""

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.support import at

NON_OBJECT_JSON = ("", "null", "[]", '[{"qty":1}]', '"text"', "7")
BROKEN_JSON = (
    None,
    "{}",
    *NON_OBJECT_JSON,
    '{"qty":',
    "{'qty':1}",
    '{"qty":1} x',
    "{}{}",
)
EDGE_CASE_TIMESTAMPS = (
    "2025-02-23T00:00:00",
    "2025-03-09T02:30:00",
    "2025-03-09T07:00:00",
    "2025-05-31T23:59:59",
    "2025-06-24T06:00:00",
    "2025-08-24T00:00:00",
    "2025-08-31T12:00:00",
    "2025-09-10T18:00:00",
    "2025-09-30T00:00:00",
    "2025-10-01T00:00:00",
)
OFFSET_SECONDS = (0, 0, 0, -1, 1, 0.75, 900, 901, 7 * 86400, 7 * 86400 + 1)
SKUS = tuple(f"S{number}" for number in range(1, 31))


class _RandomDataGenerator(Random):
    def pick(self, *values):
        return self.choice(values)

    def or_null(self, value):
        return None if self.random() < 0.1 else value

    def hot(self, max_id: int) -> int:
        """Return a skewed ID that is 1 about a third of the time and occasionally exceeds `max_id`."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id + 2)

    def sku(self) -> str:
        return (
            self.pick("s1", "S1 ", "")
            if self.random() < 0.04
            else f"S{self.hot(len(SKUS))}"
        )

    def time(self):
        return self.or_null(
            at(self.choice(EDGE_CASE_TIMESTAMPS))
            + timedelta(seconds=self.choice(OFFSET_SECONDS))
        )

    def day(self):
        return self.or_null(at(self.choice(EDGE_CASE_TIMESTAMPS)).date())

    def money(self) -> Decimal:
        return Decimal(
            self.pick("0.00", "-3.10", "22.50", "22.50", "0.05", "149.99", "99999.99")
        )

    def text(self):
        return self.pick(None, "", "Ann", "ann", " Ann", "Zoë", "名前", 'a,"b"\\\nc')

    def json(self, **fields) -> str | None:
        """Return a JSON object with randomly dropped or nulled fields, or occasionally an invalid payload."""
        if self.random() < 0.1:
            return self.choice(BROKEN_JSON)
        present_fields = {
            name: value for name, value in fields.items() if self.random() > 0.08
        }
        payload = {
            name: None if self.random() < 0.04 else value
            for name, value in present_fields.items()
        }
        return json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.pick(None, 1)
        )

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 8) + [rows[0]] * 30
        return self.sample(rows, len(rows))


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all fourteen tables."""
    rng = _RandomDataGenerator(seed)
    tables = (
        _generate_account_tables(rng)
        | _generate_catalogue_tables(rng)
        | _generate_sales_tables(rng)
        | _generate_feed_tables(rng)
    )
    return tables | _generate_post_order_tables(rng, tables)


def _generate_address(rng: _RandomDataGenerator) -> dict:
    return {name: rng.text() for name in ("street", "city", "state", "country", "zip")}


def _generate_account_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    users = [
        {
            "first_name": rng.text(),
            "last_name": rng.pick(rng.text(), "n" * 101),
            "email": f"user{rng.hot(20)}@shop.example",
            "address": rng.or_null(_generate_address(rng)),
        }
        for _ in range(25)
    ]
    sessions = [
        {
            "user_id": rng.hot(25),
            "device_id": rng.or_null(rng.randint(1, 400)),
            "device_type": rng.pick(None, "phone", "web", "d" * 51),
            "created_at": rng.time(),
            "expires_at": rng.time(),
        }
        for _ in range(150)
    ]
    return {"shop_users": users, "shop_sessions": sessions}


def _generate_catalogue_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    products = [
        {
            "category": rng.pick("Fashion", "Home"),
            "name": rng.pick(
                "Big HEADPHONES",
                "Earbuds",
                "Dress",
                "dress",
                "Vase",
                "Émail",
                "𝒳" * 255,
                "x" * 256,
            ),
            "brand": rng.text(),
            "status": (
                "active" if i < 12 else rng.pick(None, "active", "Active", "draft")
            ),
        }
        for i in range(20)
    ]
    variants = [
        {
            "sku": sku,
            "product_id": rng.randint(1, 21),
            "price": rng.money(),
            "currency": rng.pick(None, "USD", "USD", "DOLLAR"),
            "status": rng.pick(None, "Active", "discontinued", *["active"] * 9),
            "qty_available": (
                600 if sku == "S1" else rng.pick(None, -2, 0, 3, 4, 5, 40, 2**31 - 1)
            ),
            "qty_reserved": rng.pick(None, 0, -1),
            "created_at": rng.time(),
            "updated_at": rng.time(),
        }
        for sku in SKUS
    ]
    specs = [
        {
            "sku": rng.or_null(rng.sku()),
            "category": rng.pick(None, "Fashion", "Fashion", "fashion", "Home"),
            "attributes_json": rng.json(
                color=rng.pick("Blue", "blue", "Écru", 'a "b"'),
                size=rng.pick("L", "L ", 42, 4.5),
                material=rng.pick("Wool", "", True),
            ),
            "updated_at": rng.pick(None, at(EDGE_CASE_TIMESTAMPS[0]), rng.time()),
        }
        for _ in range(90)
    ]
    return {"products": products, "product_variants": variants, "product_specs": specs}


def _generate_sales_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_nullable_array(element_factory) -> list | None:
        return rng.or_null(
            [rng.or_null(element_factory()) for _ in range(rng.randint(0, 3))]
        )

    def generate_cart_item() -> dict:
        return {
            "sku": rng.or_null(rng.sku()),
            "quantity": rng.pick(None, 0, 1, 3),
            "added_at": rng.time(),
        }

    def generate_shipment() -> dict:
        return {
            "courier": rng.pick(None, "Post", "Van"),
            "tracking_number": rng.or_null(f"T{rng.hot(200)}"),
            "shipped_at": rng.time(),
            "delivered_at": rng.time(),
            "estimated_delivery_start": rng.day(),
            "estimated_delivery_end": rng.day(),
        }

    carts = [
        {
            "user_id": rng.hot(25),
            "session_id": rng.or_null(rng.hot(150)),
            "status": rng.pick(
                None, "active", "abandoned", "abandoned", "converted", "CONVERTED"
            ),
            "created_at": rng.time(),
            "updated_at": rng.time(),
            "cart_items": generate_nullable_array(generate_cart_item),
        }
        for _ in range(100)
    ]
    orders = [
        {
            "user_id": rng.hot(25),
            "cart_id": rng.or_null(rng.hot(100)),
            "status": rng.pick(None, "paid", "paid", "cancelled", "Cancelled"),
            "order_date": rng.time(),
            "paid_at": rng.time(),
            "shipping_option": rng.pick(None, "standard", "pickup"),
            **{
                name: rng.money()
                for name in (
                    "subtotal_amount",
                    "tax_amount",
                    "shipping_fee",
                    "total_amount",
                )
            },
            **{
                f"ship_{name}": value or ""
                for name, value in _generate_address(rng).items()
            },
            "shipments": generate_nullable_array(generate_shipment),
        }
        for _ in range(120)
    ]
    order_items = [
        {
            "order_id": rng.hot(120),
            "sku": rng.sku(),
            "quantity": rng.pick(-1, 0, 1, 1, 2, 9),
        }
        for _ in range(600)
    ]
    payments = [
        {
            "order_id": rng.hot(120),
            "payment_type": rng.pick("credit_card", "bank_account", "cash"),
            "status": rng.pick(
                "captured", "captured", "declined", "Declined", "refunded"
            ),
            "amount": rng.money(),
            "provider_ref": rng.pick(None, "", f"P{rng.hot(200)}"),
            "created_at": rng.time(),
        }
        for _ in range(300)
    ]
    returns = [
        {
            "return_id": rng.hot(30),
            "order_id": rng.hot(120),
            "order_item_id": rng.hot(640),
            "status": rng.pick(None, "refunded", "lost"),
            "quantity": rng.pick(-1, 0, 1, 1, 5000),
            "fee_rate": rng.pick(
                None, Decimal("0.00"), Decimal("0.05"), Decimal("1.50")
            ),
            "refund_amount": rng.money(),
            "restocking_fee": rng.money(),
            "restocked": rng.pick(None, True, False),
            "created_at": rng.time(),
        }
        for _ in range(80)
    ]
    return {
        "carts": carts,
        "shop_orders": orders,
        "order_items": order_items,
        "payment_transactions": payments,
        "return_items": returns,
    }


def _metadata(rng: _RandomDataGenerator, event_type: str) -> str | None:
    if event_type == "cart_add":
        return rng.json(
            qty=rng.pick(1, 1, 2, 2, "3", 70, 250, 0, -1, "two", 1.5, 2**31 - 1, 2**31)
        )
    if event_type == "search":
        term_keys = rng.sample(("query", "term", "term", "q"), 2)
        terms = {
            key: rng.pick("hat", "Hat", " hat ", "", "größe", 4711, "\that")
            for key in term_keys
        }
        return rng.json(filters={"term": "any", "sizes": [1, 2]}, **terms)
    if event_type == "checkout":
        return rng.json(
            shipping_option=rng.pick("standard", "expedited", "overnight", "Standard"),
            tax_rate=rng.pick(0.05, "0.0875", 0.0001, -0.05, "high"),
            pay_delay_minutes=rng.pick(0, 15, "7", -3, "soon"),
            payment_type="credit_card",
            payment_status="captured",
            provider_ref=rng.pick("r1", 5),
            courier="Post",
            tracking_number="T1",
            handling_days=rng.pick(0, 2, "1", 365, 366, -1, 1.5),
            transit_days=rng.pick(0, 3, "6", 400),
        )
    return rng.json(surface=rng.pick("page", "mail"))


def _generate_feed_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_event(sequence_number: int) -> dict:
        event_type = rng.pick(
            *["view"] * 6,
            *["cart_add"] * 8,
            "search",
            "search",
            "cart_remove",
            "checkout",
            "View",
        )
        session_id = rng.hot(150)
        # Put the hot-key session's checkouts at the end so that most of its events are replayed.
        is_hot_session_checkout = (session_id, event_type) == (1, "checkout")
        return {
            "event_id": 3 * sequence_number,
            "user_id": rng.or_null(rng.hot(25)),
            "session_id": rng.or_null(session_id),
            "device_id": rng.or_null(rng.hot(40)),
            "event_type": event_type,
            "sku": rng.or_null(rng.sku()),
            "metadata_json": _metadata(rng, event_type),
            "created_at": (
                at(EDGE_CASE_TIMESTAMPS[-1]) if is_hot_session_checkout else rng.time()
            ),
        }

    def generate_variant_payload() -> str | None:
        return rng.json(
            sku=rng.pick(rng.sku(), rng.sku(), rng.sku(), "k" * 65),
            product_id=rng.pick(1, 2, 3, "4", "x", 2**63),
            price=rng.pick(
                22.5, "22.50", 1.005, "-0.004", 12345678.9, 149.99, -1, 1e9, "ask"
            ),
            currency=rng.pick("USD", "USD", "eur", "DOLLAR"),
            status=rng.pick("active", "active", "discontinued", "Active"),
        )

    def generate_user_payload() -> str | None:
        return rng.json(
            user_id=rng.pick(None, None, rng.hot(25), str(rng.hot(25)), "me"),
            email=rng.pick("user", "User") + f"{rng.hot(60)}@shop.example",
            password_hash="made-up",
            first_name=rng.text(),
            last_name=rng.text(),
            address=rng.pick(
                _generate_address(rng),
                _generate_address(rng),
                {"zip": 1234},
                {},
                '{"city":"Text"}',
                [],
            ),
        )

    def generate_incoming_row(row_id: int) -> dict:
        table = rng.pick(*["product_variants", "shop_users"] * 4, "orders", None)
        payload = (
            generate_user_payload()
            if table == "shop_users"
            else generate_variant_payload()
        )
        return {
            "row_id": row_id,
            "target_table": table,
            "row_json": payload,
            "sent_at": rng.time(),
        }

    return {
        "event_log": rng.redelivered(
            [generate_event(sequence_number) for sequence_number in range(1, 2501)]
        ),
        "incoming_rows": rng.redelivered(
            [generate_incoming_row(row_id) for row_id in range(1, 601)]
        ),
    }


def _generate_post_order_tables(
    rng: _RandomDataGenerator, tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """Generate deliveries, later order exports, and received returns that mostly reference their own order's items."""

    def generate_delivery(delivery_id: int) -> dict:
        quantity = rng.pick(None, -1, 0, 1, 2, 2, 70, 2**31 - 1)
        sku = rng.or_null(rng.sku())
        return {
            "delivery_id": delivery_id,
            "sku": sku,
            "quantity": quantity,
            "received_at": rng.time(),
        }

    def generate_order_export(export_id: int) -> dict:
        arrived_at = rng.or_null(
            at("2025-10-12") + timedelta(seconds=rng.pick(-1, -1, 0, 1))
        )
        overrides = {
            "export_id": export_id,
            "order_id": rng.hot(130),
            "exported_at": rng.time(),
            "arrived_at": arrived_at,
        }
        return rng.choice(tables["shop_orders"]) | overrides

    def generate_return_item(order_item_id: int, item: dict) -> dict:
        keys = {
            "order_item_id": order_item_id,
            "order_id": item["order_id"],
            "return_id": 100 + item["order_id"],
        }
        anomaly = rng.pick(
            *[{}] * 12,
            {"order_id": rng.hot(120)},
            {"quantity": 1},
            {"quantity": 2**31 - 1},
        )
        status = rng.pick("received", "received", "refunded")
        return (
            rng.choice(tables["return_items"])
            | keys
            | {"status": status, "quantity": item["quantity"]}
            | anomaly
        )

    return_items = [
        generate_return_item(*entry)
        for entry in enumerate(tables["order_items"], 1)
        if entry[1]["order_id"] > 90
    ]
    return {
        "stock_deliveries": rng.redelivered(
            [generate_delivery(delivery_id) for delivery_id in range(1, 81)]
        ),
        "order_exports": rng.redelivered(
            [generate_order_export(export_id) for export_id in range(1, 301)]
        ),
        "return_items": tables["return_items"] + return_items,
    }
