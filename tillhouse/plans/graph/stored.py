"""Queries and an integrity audit for the graph written by `graph_build`. Neither reads the shop's tables."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.operators.baskets import names_any
from tillhouse.operators.graph import EDGE_ENDPOINTS, VERTEX_KEYS
from tillhouse.operators.paths import Graph, Path, count_paths
from tillhouse.operators.relational import union_all
from tillhouse.operators.rules import fail_on_rows
from tillhouse.plans.affinity.baskets import AUDIO_KEYWORDS, most_ordered_names
from tillhouse.plans.graph.projection import graph_build
from tillhouse.session import apply_scale_settings
from tillhouse.sources.shop import Source
from tillhouse.sources.store import Store, open_store

VIOLATIONS_TABLE = "graph_faults"

_KEY_TYPES = {
    "user_id": "bigint",
    "product_id": "bigint",
    "sku": "string",
    "term": "string",
}


def open_graph(spark: SparkSession, folder: str) -> Graph:
    apply_scale_settings(spark)
    return cache(Store(spark, folder).read)


def match_stored_paths(
    spark: SparkSession, folder: str, path: Path, group_cols: Sequence[str]
) -> DataFrame:
    """Run `count_paths` for a path pattern against the graph stored in `folder`."""
    return count_paths(open_graph(spark, folder), path, group_cols)


def shopping_paths(keywords: Sequence[str] = AUDIO_KEYWORDS) -> dict[str, Path]:
    """Return the `customer`-to-`product` path patterns used in business queries, keyed by name."""
    customer = Path.at("customer", "Customer")
    purchase_path = customer.along("PURCHASED", "bought").along("OF_PRODUCT", "product")
    return {
        "bought_with": (
            Path.at("keyword_product", "Product")
            .where(names_any(keywords))
            .against("OF_PRODUCT", "keyword_variant")
            .against("PURCHASED", "customer", order_id="order_id")
            .along("PURCHASED", "bought", order_id="order_id")
            .along("OF_PRODUCT", "product")
            .where(~names_any(keywords))
        ),
        "viewed_and_bought": purchase_path.against("VIEWED", "customer"),
        "carted_not_bought": customer.along("ADDED_TO_CART", "carted")
        .along("OF_PRODUCT", "product")
        .unless(purchase_path),
    }


def graph_product_paths(
    spark: SparkSession, source: str, keywords: Sequence[str] = AUDIO_KEYWORDS
) -> DataFrame:
    """Count stored graph paths per product: bought with a keyword product, viewed and bought, or only carted."""
    graph = open_graph(spark, source)
    matches = union_all(
        count_paths(graph, path, ["product", "customer"]).withColumn(
            "pattern", lit(pattern)
        )
        for pattern, path in shopping_paths(keywords).items()
    )
    return (
        matches.groupBy("pattern", col("product").alias("product_id"))
        .agg(expr("sum(n_paths) AS n_paths"), expr("count(*) AS n_customers"))
        .join(graph("Product"), "product_id")
        .select("pattern", "product_id", "name", "n_paths", "n_customers")
    )


def graph_bought_together(
    spark: SparkSession,
    source: str,
    keywords: Sequence[str] = AUDIO_KEYWORDS,
    k: int = 3,
) -> DataFrame:
    """Compute the same result as `bought_together` using only the stored graph."""
    graph = open_graph(spark, source)
    path_counts = count_paths(
        graph, shopping_paths(keywords)["bought_with"], ["product", "order_id"]
    )
    return most_ordered_names(
        path_counts.join(graph("Product"), col("product") == col("product_id")), k
    )


def stored_graph_paths(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the shop's graph to `target` and run `graph_product_paths` against it."""
    folder = open_store(spark, target).folder.path
    graph_build(spark, source, folder)
    return graph_product_paths(spark, folder)


def audit_stored_graph(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Report duplicate vertex keys and dangling edge references in a stored graph.

    Returns one row per vertex label or edge type, `fault` and `vertex_key`, with the number of affected
    vertices or edges in `n_rows`. A valid graph yields no rows. The report is written to `target`, and
    the graph is not modified. With `strict`, any violation fails the job after the report is written.
    """
    graph_store = Store(spark, source)
    report_store = open_store(spark, target)
    if report_store.folder.path == graph_store.folder.path:
        raise ValueError(
            "The audit leaves the graph's folder as it is, so its report needs another target"
        )

    def read_vertex_keys(name: str, checks: dict[str, str]) -> DataFrame:
        keys = [VERTEX_KEYS[label] for label in checks.values()]
        stack_args = (
            f"'{violation}', '{label}', string({key})"
            for (violation, label), key in zip(checks.items(), keys)
        )
        df = graph_store.read(
            name, ", ".join(f"{key} {_KEY_TYPES[key]}" for key in keys)
        )
        return df.selectExpr(
            f"'{name}' AS name",
            f"stack({len(checks)}, {', '.join(stack_args)}) AS (fault, label, key)",
        )

    table_checks = {label: {"repeated_key": label} for label in VERTEX_KEYS}
    table_checks |= {
        name: {"missing_source": src, "missing_target": dst}
        for name, (src, dst, _) in EDGE_ENDPOINTS.items()
    }
    # Edges are pre-aggregated map-side, so the window sees at most eight rows per key, even for high-degree vertices.
    violations = (
        union_all(
            read_vertex_keys(name, checks) for name, checks in table_checks.items()
        )
        .groupBy("label", "key", "name", "fault")
        .agg(expr("count(*) AS n_rows"))
        .withColumn(
            "is_known",
            expr(
                "bool_or(name = label AND key IS NOT NULL) OVER (PARTITION BY label, key)"
            ),
        )
        .where("if(name = label, n_rows > 1, NOT is_known)")
        .selectExpr("name", "fault", "key AS vertex_key", "n_rows")
    )
    report = report_store.replace(VIOLATIONS_TABLE, violations)
    if strict:
        fail_on_rows(report, "The stored graph has faults")
    return report
