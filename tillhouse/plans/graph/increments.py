"""Incremental updates to a stored graph, without a full rebuild."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.operators import graph
from tillhouse.operators.orders import with_returned_sku
from tillhouse.operators.relational import (
    sum_by_part,
    filter_new_rows,
    filter_to_key_range,
)
from tillhouse.plans.graph.projection import BUILD_LABEL, graph_tables
from tillhouse.session import run_concurrently
from tillhouse.sources.arrivals import Arrivals
from tillhouse.sources.keyed import KeyedTable, Layout
from tillhouse.sources.schema import EVENTS, ORDER_ITEMS, RETURN_ITEMS, Table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Shop, Source, open_shop
from tillhouse.sources.store import Commit, open_store

LABEL, SPANS = "graph_increment", "view_spans"

# Merge keys for upserted tables, and deduplication keys for append-only tables.
_UPSERT_KEYS = {"Product": "product_id", "Variant": "sku", "OF_PRODUCT": "sku"}
_APPEND_KEYS = {
    name: key for name, (_, _, key) in graph.EDGE_ENDPOINTS.items() if key
} | {"Customer": "user_id"}


def extend_graph(
    spark: SparkSession, source: Source, target: str | None = None, enrich: bool = True
) -> DataFrame:
    """Add new customers, catalog entries and edges to the stored graph, and count total and added rows per table.

    Each run reads only new event, order line and return files. Redelivered rows are deduplicated,
    and late-arriving views update their VIEWED edge however late they are. Rows whose user, order,
    line, SKU or product has not been exported yet are deferred to a later run. All changes are written
    in one commit. The first run, and the first after `graph_build`, reads the full source.

    Nothing is deleted: a deactivated vertex remains but gets no new edges, and edges are not backfilled
    for a newly activated one. Existing customers are updated by `graph_customer_merge`.
    For an append-only source, the graph matches the output of `graph_build`.
    """
    shop = open_shop(spark, source)
    store = open_store(spark, target)
    with store.commit(LABEL) as commit:
        ingestion = Arrivals(shop, commit, LABEL, rebuild=BUILD_LABEL)

        def read_batch(table: Table) -> DataFrame:
            new_rows = ingestion.take(table)
            deferred = ingestion.kept(f"waiting_{table.name}", table.ddl)
            return new_rows.unionByName(
                deferred
                if table.redelivered
                else deferred.join(new_rows, table.key, "anti")
            )

        events, lines, returns = run_concurrently(
            spark, read_batch, [EVENTS, ORDER_ITEMS, RETURN_ITEMS]
        ).values()
        orders = filter_to_key_range(
            shop.orders,
            lines.select("order_id").union(returns.select("order_id")),
            "order_id",
        )
        returned_lines = filter_to_key_range(shop.order_items, returns, "order_item_id")
        batch = shop.with_tables(
            event_log=events,
            order_items=lines,
            return_items=returns,
            shop_orders=orders,
        )
        tables = graph_tables(batch, enrich)
        tables["RETURNED"] = graph.returned_edges(
            returns, returned_lines, orders, shop.users, shop.variants
        )
        previous_tables = {
            name: store.read_or_empty(name, df.schema) for name, df in tables.items()
        }

        writer = _GraphWriter(commit, ingestion)
        views = graph.single_view_spans(events, shop.users, tables["OF_PRODUCT"])
        writes = [
            partial(writer.merge_views, views),
            *(
                partial(writer.append, name, tables[name], key)
                for name, key in _APPEND_KEYS.items()
            ),
            *(
                partial(writer.merge, name, tables[name], key)
                for name, key in _UPSERT_KEYS.items()
            ),
            *(
                partial(
                    commit.replace,
                    f"waiting_{table.name}",
                    df.select(*table.columns).distinct(),
                )
                for table, df in _find_unresolved_rows(batch, returned_lines).items()
            ),
        ]
        run_concurrently(spark, lambda write: write(), writes)

    def build_count_inputs(name: str) -> DataFrame:
        current = store.read(name, tables[name].schema).selectExpr(
            "1L AS n_rows", "1L AS n_added"
        )
        return current.union(previous_tables[name].selectExpr("0L", "-1L"))

    kind = (
        when(col("name").isin(*graph.VERTEX_KEYS), "vertex")
        .otherwise("edge")
        .alias("kind")
    )
    return sum_by_part(
        {name: build_count_inputs(name) for name in tables}, "name"
    ).select("name", kind, "n_rows", "n_added")


def _find_unresolved_rows(
    batch: Shop, returned_lines: DataFrame
) -> dict[Table, DataFrame]:
    """Return each table's rows whose foreign keys have no match in the shop yet."""
    users = batch.users.selectExpr("user_id", "true AS has_user")
    skus = batch.variants.join(batch.products, "product_id", "semi").selectExpr(
        "sku", "true AS has_sku"
    )
    buyers = batch.orders.select("order_id", "user_id")

    def filter_unresolved(df: DataFrame, requires_sku_expr: str = "true") -> DataFrame:
        joined = df.join(users, "user_id", "left").join(skus, "sku", "left")
        return joined.where(
            f"has_user IS NULL OR has_sku IS NULL AND {requires_sku_expr}"
        )

    events = batch.events.where("user_id IS NOT NULL AND event_type != 'checkout'")
    returns = with_returned_sku(batch.return_items, returned_lines, "left")
    return {
        EVENTS: filter_unresolved(
            events.where("sku IS NOT NULL OR event_type = 'search'"),
            "event_type != 'search'",
        ),
        ORDER_ITEMS: filter_unresolved(
            batch.order_items.join(buyers, "order_id", "left")
        ),
        RETURN_ITEMS: filter_unresolved(returns.join(buyers, "order_id", "left")),
    }


class _GraphWriter:
    """Updates the graph tables in one commit, or overwrites them if there is no previous run to resume from."""

    def __init__(self, commit: Commit, ingestion: Arrivals):
        self._commit, self._arrivals = commit, ingestion

    def append(self, name: str, df: DataFrame, key: str) -> None:
        if self._arrivals.is_resumed:
            existing = self._arrivals.kept(name, df.schema)
            df = filter_new_rows(materialize(df, "arrived"), existing, key).select(
                *df.columns
            )
            added = self._commit.append(name, df)
        else:
            added = self._commit.replace(name, df)
        if name == "SEARCHED":
            self.append("SearchTerm", graph.search_term_vertices(added), "term")

    def merge(self, name: str, df: DataFrame, key: str) -> None:
        if self._arrivals.is_resumed:
            self._keyed(name, df, key).upsert(self._commit, df)
        else:
            self._commit.replace(name, df)

    def merge_views(self, views: DataFrame) -> None:
        """Merge views into the VIEWED edges. The edges have no event IDs, so their source spans are stored too."""
        spans = materialize(graph.merge_view_spans(views), "new-spans")
        viewers = spans.select("user_id").distinct()
        if self._arrivals.is_resumed:
            existing = (
                self._keyed(SPANS, spans, "user_id")
                .near(viewers)
                .join(viewers, "user_id", "semi")
            )
            spans = materialize(
                graph.merge_view_spans(existing.unionByName(spans)), "merged-spans"
            )
        for name, df in (SPANS, spans), ("VIEWED", graph.spans_to_edges(spans)):
            table = self._keyed(name, df, "user_id")
            if self._arrivals.is_resumed:
                table.replace_keys(self._commit, viewers, df)
            else:
                self._commit.replace(name, table.layout.arrange(df))

    def _keyed(self, name: str, df: DataFrame, key: str) -> KeyedTable:
        return KeyedTable(
            self._commit.store,
            name,
            df.schema,
            Layout.by_hash(key, self._commit.store, name),
        )
