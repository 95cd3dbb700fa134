"""Build the graph's vertex and edge tables, individually or as a full graph."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tillhouse.operators import changes, graph
from tillhouse.operators.events import first_events_by_id
from tillhouse.operators.relational import count_rows, union_all
from tillhouse.operators.rules import fail_on_rows, find_duplicates
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed import KeyedTable, Layout
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Shop, Source, open_shop
from tillhouse.sources.store import Commit, open_store

BUILD_LABEL = "graph"


def graph_customer_vertices(spark: SparkSession, source: Source) -> DataFrame:
    """Return Customer vertices with each user's names, city and state."""
    return graph.customer_vertices(open_shop(spark, source).users)


def graph_product_vertices(spark: SparkSession, source: Source) -> DataFrame:
    """Return Product vertices with each active product's name, brand and category."""
    return graph.product_vertices(open_shop(spark, source).products)


def graph_variant_vertices(
    spark: SparkSession, source: Source, enrich: bool = True
) -> DataFrame:
    """Return Variant vertices with color and size from the specs, and the linked product ID, if any."""
    shop = open_shop(spark, source)
    product_edges = graph_of_product_edges(spark, shop).toDF("sku", "of_product_id")
    return graph.variant_vertices(shop.variants, shop.specs if enrich else None).join(
        product_edges, "sku", "left"
    )


def graph_of_product_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return OF_PRODUCT edges from active variants to their active products."""
    shop = open_shop(spark, source)
    return graph.of_product_edges(shop.variants, shop.products)


def graph_viewed_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return one VIEWED edge per customer and product, with timestamps of the first and last views by arrival."""
    shop = open_shop(spark, source)
    return graph.viewed_edges(
        shop.events, shop.users, graph_of_product_edges(spark, shop)
    )


def graph_cart_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return ADDED_TO_CART and REMOVED_FROM_CART edges from customers to variants, one per event."""
    shop = open_shop(spark, source)
    return graph.cart_edges(shop.events, shop.users, shop.variants)


def graph_searched_edges(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the SEARCHED edges and their destination SearchTerm vertices, and return the edges."""
    shop = open_shop(spark, source)
    with open_store(spark, target).commit("searches") as commit:
        edges = commit.replace(
            "SEARCHED", graph.searched_edges(shop.events, shop.users)
        )
        commit.replace("SearchTerm", graph.search_term_vertices(edges))
    return edges


def graph_search_term_vertices(spark: SparkSession, source: Source) -> DataFrame:
    """Return SearchTerm vertices, one per distinct customer search term."""
    shop = open_shop(spark, source)
    return graph.search_term_vertices(graph.customer_searches(shop.events, shop.users))


def graph_purchased_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return PURCHASED edges from customers to variants, one per order line."""
    shop = open_shop(spark, source)
    return graph.purchased_edges(
        shop.order_items, shop.orders, shop.users, shop.variants
    )


def graph_returned_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return RETURNED edges from customers to variants, one per return line."""
    shop = open_shop(spark, source)
    return graph.returned_edges(
        shop.return_items, shop.order_items, shop.orders, shop.users, shop.variants
    )


def graph_tables(shop: Shop, enrich: bool = True) -> dict[str, DataFrame]:
    """Return the seven edge and four vertex tables, keyed by name, largest first. All are evaluated lazily."""
    product_edges = graph.of_product_edges(shop.variants, shop.products)
    return {
        "VIEWED": graph.viewed_edges(shop.events, shop.users, product_edges),
        "SEARCHED": graph.searched_edges(shop.events, shop.users),
        **_split_by_edge_type(graph_cart_edges(shop.spark, shop)),
        "PURCHASED": graph_purchased_edges(shop.spark, shop),
        "RETURNED": graph_returned_edges(shop.spark, shop),
        "OF_PRODUCT": product_edges,
        "SearchTerm": graph_search_term_vertices(shop.spark, shop),
        "Customer": graph.customer_vertices(shop.users),
        "Variant": graph.variant_vertices(
            shop.variants, shop.specs if enrich else None
        ),
        "Product": graph.product_vertices(shop.products),
    }


def write_graph(
    shop: Shop, commit: Commit, enrich: bool = True
) -> dict[str, DataFrame]:
    """Overwrite all `graph_tables`, scanning each event type once, and return the stored tables."""
    tables = graph_tables(shop, enrich)

    def write_table_group(name: str) -> dict[str, DataFrame]:
        if name == "ADDED_TO_CART":
            return commit.replace_all(
                _split_by_edge_type(
                    materialize(graph_cart_edges(shop.spark, shop), "cart-edges")
                )
            )
        stored = {name: commit.replace(name, tables[name])}
        if name == "SEARCHED":
            stored["SearchTerm"] = commit.replace(
                "SearchTerm", graph.search_term_vertices(stored[name])
            )
        return stored

    primary_tables = [
        name for name in tables if name not in ("REMOVED_FROM_CART", "SearchTerm")
    ]
    return dict(
        ChainMap(
            *run_concurrently(shop.spark, write_table_group, primary_tables).values()
        )
    )


def _split_by_edge_type(cart_edges: DataFrame) -> dict[str, DataFrame]:
    edge_types = "ADDED_TO_CART", "REMOVED_FROM_CART"
    return {
        edge_type: cart_edges.where(f"edge_type = '{edge_type}'").drop("edge_type")
        for edge_type in edge_types
    }


def graph_edge_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return an edge list for graph tools, with `src` and `dst` IDs like Customer:7 and parallel edge counts."""
    tables = graph_tables(open_shop(spark, source), enrich=False)
    edges = union_all(
        tables[name].selectExpr(
            *(
                f"concat('{label}:', {graph.VERTEX_KEYS[label]}) AS {endpoint}"
                for endpoint, label in (("src", src_label), ("dst", dst_label))
            ),
            f"'{name}' AS edge_type",
        )
        for name, (src_label, dst_label, _) in graph.EDGE_ENDPOINTS.items()
    )
    return edges.groupBy("src", "dst", "edge_type").agg(expr("count(*) AS n_edges"))


def graph_build(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    enrich: bool = True,
    event_limit: int | None = None,
) -> DataFrame:
    """Rebuild the stored graph and return the row count of each vertex and edge table.

    All eleven tables are committed atomically, and only if vertex keys are unique; a failed run
    leaves the previous graph intact. Set `event_limit` to build a trial graph from the first N events.
    """
    shop = open_shop(spark, source)
    if event_limit:
        shop = shop.with_tables(
            event_log=first_events_by_id(shop.events, event_limit).drop("position")
        )
    with open_store(spark, target).commit(BUILD_LABEL) as commit:
        stored = write_graph(shop, commit, enrich)
        _require_unique_keys({label: stored[label] for label in graph.VERTEX_KEYS})
    kind = when(col("name").isin(*graph.VERTEX_KEYS), "vertex").otherwise("edge")
    return count_rows(stored, "name").select("name", kind.alias("kind"), "n_rows")


def graph_customer_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Upsert each account's latest change into the stored Customer vertices and return the outcome per account.

    If the table does not exist, it is seeded from the users. Vertices are hash-partitioned by key into
    `partitions` partitions, and only those containing a changed vertex are rewritten.
    """
    shop = open_shop(spark, source)
    store = open_store(spark, target)
    updates = graph.customer_vertices(
        changes.latest_changes(changes.account_changes(shop.incoming_rows), "user_id")
    )
    customers = KeyedTable(
        store,
        "Customer",
        updates.schema,
        Layout.by_hash("user_id", store, "Customer", partitions),
    )
    seed = None if store.has("Customer") else graph_customer_vertices(spark, shop)
    with store.commit("customers") as commit:
        return customers.upsert(commit, updates, seed=seed)


def _require_unique_keys(vertices: dict[str, DataFrame]) -> None:
    keys = union_all(
        df.selectExpr(
            f"'{label}' AS label", f"string({graph.VERTEX_KEYS[label]}) AS key"
        )
        for label, df in vertices.items()
    )
    fail_on_rows(find_duplicates(keys), "Vertex keys repeat")
