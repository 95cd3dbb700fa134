"""Jobs that load tables and apply incoming changes to them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import RUN_TIME
from tillhouse.functions.json_text import to_json_object
from tillhouse.operators import changes
from tillhouse.operators.folding import unfold_exports
from tillhouse.operators.merge import conform
from tillhouse.operators.relational import count_rows, sum_by_part, union_all
from tillhouse.operators.rules import deduplicate_by_key, with_rejection_reason
from tillhouse.operators.specs import current_specs, latest_specs
from tillhouse.session import run_concurrently
from tillhouse.sources import schema
from tillhouse.sources.documents import (
    COLLECTION,
    specs_to_documents,
    read_documents,
    read_export,
    write_documents,
)
from tillhouse.sources.dumps import read_dump
from tillhouse.sources.keyed import KeyedTable, Layout
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Source, apply_warehouse_layout, open_shop
from tillhouse.sources.store import Store, create_empty_df, open_store

_NEW_USERS_SCHEMA = """user_id bigint, row_id bigint, address_id bigint, email string, password_hash string,
                first_name string, last_name string, created_at timestamp, updated_at timestamp"""


class TargetNotEmpty(Exception):
    """Raised when an initial load targets a warehouse that already has rows."""


def shop_initial_load(
    spark: SparkSession, source: Source, target: str | None = None, reset: bool = False
) -> DataFrame:
    """Load the exports into an empty warehouse and count the read, duplicate, rejected and loaded rows per table.

    Rows are deduplicated by key. Rejected rows go to `quarantine/TABLE` with the rejection reason.
    A non-empty warehouse raises `TargetNotEmpty` and is left unchanged, unless `reset` truncates it first.
    """
    shop = open_shop(spark, source)
    warehouse = open_store(spark, target)
    if reset:
        reset_warehouse(warehouse)
    _require_empty(warehouse)

    with warehouse.commit("load") as commit:

        def load_table(name: str) -> DataFrame:
            table = schema.TABLES[name]
            source_df = shop.table(name)
            checked_df = with_rejection_reason(
                deduplicate_by_key(source_df, table), table
            )
            rejected_df = commit.replace(
                f"quarantine/{name}", checked_df.where("refusal IS NOT NULL")
            )
            loaded_df = commit.append(
                name,
                apply_warehouse_layout(
                    checked_df.where("refusal IS NULL").drop("refusal"), name
                ),
            )
            keys = source_df.select(table.key).distinct()
            metric_dfs = {
                "n_read": source_df,
                "n_keys": keys,
                "n_refused": rejected_df,
                "n_loaded": loaded_df,
            }
            return union_all(
                df.selectExpr(f"1L AS {metric}") for metric, df in metric_dfs.items()
            )

        metrics_by_table = {}
        for generation in schema.iter_topological_generations():
            metrics_by_table |= run_concurrently(spark, load_table, generation)

    return sum_by_part(metrics_by_table, "table_name").selectExpr(
        "table_name", "n_read", "n_read - n_keys AS n_repeated", "n_refused", "n_loaded"
    )


def reset_warehouse(warehouse: Store) -> None:
    """Replace the warehouse's tables with empty ones that have the declared schemas."""
    with warehouse.commit("reset") as commit:
        commit.replace_all(
            {
                table.name: create_empty_df(warehouse.spark, table.ddl)
                for table in schema.RELATIONAL_TABLES
            }
        )


def _require_empty(warehouse: Store) -> None:
    if not warehouse.exists():
        return
    non_empty_tables = [
        table.name
        for table in schema.RELATIONAL_TABLES
        if not warehouse.read_or_empty(table.name, table.ddl).isEmpty()
    ]
    if non_empty_tables:
        raise TargetNotEmpty(
            f"{warehouse.folder.path} already has rows in {', '.join(non_empty_tables)}; reset it first"
        )


def normalized_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the shop as the relational database's seventeen flat tables for bulk loading, and return row counts."""
    with open_store(spark, target).commit("export") as commit:
        return count_rows(
            commit.replace_all(unfold_exports(open_shop(spark, source))), "table_name"
        )


def import_order_dump(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the orders table with the CSV dump in `source`, preserving all values.

    Records with a type mismatch or a missing required value are quarantined.
    """
    table = schema.ORDERS.without("shipments")
    records = materialize(read_dump(spark, source, table), "dump")
    with open_store(spark, target).commit("import") as commit:
        commit.replace(
            f"quarantine/{table.name}",
            records.where("refusal IS NOT NULL").select("record", "refusal"),
        )
        return commit.replace(
            table.name, records.where("refusal IS NULL").select(*table.columns)
        )


def spec_collection_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the spec collection with the current document for each SKU, and return a summary of each document."""
    collection = open_store(spark, target)
    write_documents(collection, current_specs(open_shop(spark, source).specs))
    return read_documents(collection).selectExpr(
        "sku",
        "doc_id",
        "category",
        """array_sort(array_distinct(map_keys(map_filter(attributes, (name, value) -> value IS NOT NULL))))
           AS attribute_names""",
        "attributes['color'] AS color",
        "attributes['size'] AS size",
        "updated_at",
    )


def import_spec_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the spec collection with the latest document per SKU from a document store's JSON Lines export folder.

    Returns one row per document and attribute, with the value's JSON type. Lines that are not JSON
    objects or have no SKU are quarantined with their raw text.
    """
    parsed_lines = materialize(read_export(spark, source), "spec-export")
    latest_df = materialize(
        latest_specs(parsed_lines.where("refusal IS NULL").drop("line", "refusal")),
        "spec-documents",
    )
    serialized_df = latest_df.withColumn(
        "attributes_json", to_json_object("attributes")
    )
    with open_store(spark, target).commit("import") as commit:
        commit.replace(
            f"quarantine/{COLLECTION}",
            parsed_lines.where("refusal IS NOT NULL").select("line", "refusal"),
        )
        commit.replace(
            COLLECTION, specs_to_documents(serialized_df).select("document"), "text"
        )
    attributes_expr = "inline_outer(attributes) AS (attribute, value, value_type)"
    return latest_df.selectExpr(
        "sku", attributes_expr, "doc_id", "category", "updated_at"
    )


def signup_load(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Append new accounts and their addresses with consecutive ids, and return the accounts added across all runs.

    Sign-ups whose email is already in use are quarantined. Sign-ups loaded by an earlier run
    keep their ids and are skipped.
    """
    shop = open_shop(spark, source)
    store = open_store(spark, target)
    existing_signups = store.read_or_empty("users", _NEW_USERS_SCHEMA)
    all_users = union_all(
        [
            shop.users.select("user_id", "email"),
            existing_signups.select("user_id", "email", "address_id"),
        ]
    )
    max_user_id, max_address_id = all_users.agg(
        F.max("user_id"), F.max("address_id")
    ).first()

    new_signups = changes.signups(shop.incoming_rows).join(
        existing_signups, "row_id", "anti"
    )
    checked_df = materialize(
        changes.validate_signups(new_signups, all_users), "signups"
    )
    new_users = changes.assign_signup_ids(
        changes.accepted_rows(checked_df),
        (max_user_id or 0) + 1,
        (max_address_id or 0) + 1,
        now,
    )
    with store.commit("signups") as commit:
        commit.append(
            "addresses",
            new_users.where("address_id IS NOT NULL").select("address_id", "address.*"),
        )
        commit.append("users", new_users.select(*existing_signups.columns))
        commit.replace("quarantine/users", changes.rejected_rows(checked_df))

    addresses = store.read("addresses", "address_id bigint, city string, zip string")
    return (
        store.read("users", _NEW_USERS_SCHEMA)
        .join(addresses, "address_id", "left")
        .select(
            "user_id",
            "row_id",
            "address_id",
            "email",
            "first_name",
            "last_name",
            "city",
            "zip",
            "created_at",
        )
    )


def variant_rows_conform(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Cast incoming variant rows to the table's types, fill in defaults, and report any rejection reasons.

    Accepted rows are written with the variant table's schema. Rejected rows are quarantined with their raw text.
    """
    checked_df = materialize(
        changes.variant_rows(open_shop(spark, source).incoming_rows), "variant-rows"
    )
    accepted_df = conform(
        changes.accepted_rows(checked_df),
        schema.VARIANTS,
        now,
        keep=["row_id", "sent_at"],
    )
    with open_store(spark, target).commit("conform") as commit:
        commit.replace_all(
            {
                "variant_rows": accepted_df,
                "quarantine/variant_rows": changes.rejected_rows(checked_df),
            }
        )
    return checked_df.select("row_id", "sku", *changes.VARIANT_VALUE_COLUMNS, "error")


def variant_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    now: datetime = RUN_TIME,
    partitions: int | None = None,
) -> DataFrame:
    """Upsert the latest incoming change for each SKU into the catalog, and return every row with its merge outcome.

    The first run seeds the table from the source's variants, hash-partitioned by SKU into `partitions`.
    Later runs join only partitions with incoming changes, and rewrite only those whose contents change.
    """
    shop = open_shop(spark, source)
    store = open_store(spark, target)
    table = schema.VARIANTS
    catalog = KeyedTable(
        store,
        table.name,
        table.ddl,
        Layout.by_hash("sku", store, table.name, partitions),
    )
    checked_df = changes.variant_rows(shop.incoming_rows)
    updates = changes.latest_changes(changes.accepted_rows(checked_df), "sku").select(
        "sku", *changes.VARIANT_VALUE_COLUMNS
    )
    with store.commit("upsert") as commit:
        commit.replace(f"quarantine/{table.name}", changes.rejected_rows(checked_df))
        merged_df = catalog.upsert(
            commit, updates, now, seed=None if store.has(table.name) else shop.variants
        )
    return merged_df.drop("qty_reserved")
