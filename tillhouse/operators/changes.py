"""Parse and validate inserts and updates that arrive as JSON, and select the latest change per key."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.json_text import as_decimal, as_integer, with_members
from tillhouse.functions.utc import timestamp_literal
from tillhouse.operators.ordered import first_per_group, with_row_number
from tillhouse.operators.relational import join_summary
from tillhouse.sources.schema import MONEY, USERS, VARIANTS, Table

VARIANT_VALUE_COLUMNS = ("product_id", "price", "currency", "status")
LAST_SENT_FIRST = "sent_at DESC NULLS LAST, row_id DESC"

# Parse with a typed schema so that a string that only looks like a JSON object is not accepted as an address.
_ADDRESS_EXPR = f"from_json(row_json, 'address {USERS.field('address').type}').address"


def _parse_rows_for_table(incoming: DataFrame, table: Table) -> DataFrame:
    return with_members(
        incoming.where(f"target_table = '{table.name}'").distinct(), "row_json"
    )


def _field_or_default(name: str) -> Column:
    default = VARIANTS.field(name).default
    return expr(
        f"if(NOT map_contains_key(members, '{name}'), {default}, members['{name}']) AS {name}"
    )


def variant_rows(incoming: DataFrame) -> DataFrame:
    """Parse incoming variant rows with the table's types and defaults, setting `error` on those that are invalid."""
    parsed = _parse_rows_for_table(incoming, VARIANTS).select(
        "row_id",
        "sent_at",
        "row_json",
        expr("members IS NULL AS is_broken"),
        expr("members['sku'] AS sku"),
        as_integer("members['product_id']", "bigint").alias("product_id"),
        as_decimal("members['price']", MONEY).alias("price"),
        _field_or_default("currency"),
        _field_or_default("status"),
    )
    return parsed.selectExpr(
        "* EXCEPT (is_broken)",
        f"""CASE WHEN is_broken THEN 'bad_json'
                 WHEN sku IS NULL OR length(sku) NOT BETWEEN 1 AND {VARIANTS.field("sku").max_length} THEN 'bad_sku'
                 WHEN product_id IS NULL THEN 'bad_product_id'
                 WHEN price IS NULL OR price < 0 THEN 'bad_price'
                 WHEN length(currency) > {VARIANTS.field("currency").max_length} THEN 'bad_currency'
                 WHEN status NOT IN {VARIANTS.field("status").allowed} THEN 'bad_status'
            END AS error""",
    )


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without their raw JSON."""
    return validated.where("error IS NULL").drop("error", "row_json")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw JSON and error, for quarantine."""
    return validated.where("error IS NOT NULL").select(
        "row_id", "sent_at", "row_json", "error"
    )


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key by `sent_at` rather than by arrival order."""
    return first_per_group(changes, [key], LAST_SENT_FIRST)


def account_changes(incoming: DataFrame) -> DataFrame:
    """Parse the names and address of incoming account rows that have a `user_id`."""
    changes = _parse_rows_for_table(incoming, USERS).select(
        "row_id",
        "sent_at",
        as_integer("members['user_id']", "bigint").alias("user_id"),
        expr("members['first_name'] AS first_name"),
        expr("members['last_name'] AS last_name"),
        expr(f"{_ADDRESS_EXPR} AS address"),
    )
    return changes.where("user_id IS NOT NULL")


def signups(incoming: DataFrame) -> DataFrame:
    """Parse incoming account rows that have credentials but no `user_id` yet."""
    signup_rows = _parse_rows_for_table(incoming, USERS).where(
        "members['user_id'] IS NULL AND members['email'] IS NOT NULL AND members['password_hash'] IS NOT NULL"
    )
    field_exprs = (
        f"members['{name}'] AS {name}"
        for name in ("email", "password_hash", "first_name", "last_name")
    )
    return signup_rows.selectExpr(
        "row_id", "sent_at", "row_json", *field_exprs, f"{_ADDRESS_EXPR} AS address"
    )


def validate_signups(candidates: DataFrame, users: DataFrame) -> DataFrame:
    """Set `error` on sign-ups whose email already exists in `users` or in an earlier sign-up."""
    emails = candidates.selectExpr("email", "row_id", "false AS is_taken").unionByName(
        users.selectExpr("email", "true AS is_taken"), allowMissingColumns=True
    )
    email_summary = emails.groupBy("email").agg(
        expr("min(row_id) AS first_row_id"), expr("max(is_taken) AS is_taken")
    )
    return join_summary(candidates, email_summary, ["email"]).selectExpr(
        "* EXCEPT (first_row_id, is_taken)",
        "CASE WHEN is_taken THEN 'email_taken' WHEN row_id > first_row_id THEN 'email_repeated' END AS error",
    )


def assign_signup_ids(
    valid_signups: DataFrame, first_user_id: int, first_address_id: int, now: datetime
) -> DataFrame:
    """Assign consecutive user ids to sign-ups in arrival order, and address ids to those that have an address."""
    users = with_row_number(
        valid_signups, [], ["row_id"], "user_id", start=first_user_id
    )
    addresses = with_row_number(
        valid_signups.where("address IS NOT NULL").select("row_id"),
        [],
        ["row_id"],
        "address_id",
        start=first_address_id,
    )
    return users.join(addresses, "row_id", "left").withColumns(
        {"created_at": timestamp_literal(now), "updated_at": timestamp_literal(now)}
    )
