"""Product recommendations and embeddings learned from customers' views, cart additions and purchases."""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.utc import timestamp_literal
from tillhouse.operators.networks import with_degrees
from tillhouse.operators.ordered import top_per_group, with_row_number
from tillhouse.operators.relational import union_all
from tillhouse.operators.round_trips import build_round_trip_propagator
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shop import Shop, Source, open_shop
from tillhouse.sources.store import open_store

# Implicit feedback weight of each interaction type.
VIEW_STRENGTH = 1
CART_STRENGTH = 2
PURCHASE_STRENGTH = 3

# Smoothing term added to a product's degree to down-weight products with few interactions.
PRIOR_DEGREE = 5
# Candidate ranks are generated in blocks of this size to spread a single user's ranks across tasks.
RANKS_PER_ROW = 1024
# Number of product-to-user-to-product propagation rounds applied to the random initial vectors.
POWER_ITERATIONS = 4
# Sentinel cluster id covering all products, used to pad short recommendation lists with popular ones.
WHOLE_CATALOGUE = -1


def contacts(shop: Shop) -> DataFrame:
    """Return the user, product, time (`at`) and `strength` of every timestamped view, cart addition and purchase."""
    event_interactions = shop.events.where(
        "event_type IN ('view', 'cart_add')"
    ).selectExpr(
        "user_id",
        "sku",
        "created_at AS at",
        f"if(event_type = 'view', {VIEW_STRENGTH}, {CART_STRENGTH}) AS strength",
    )
    purchases = shop.order_items.join(shop.orders, "order_id").selectExpr(
        "user_id", "sku", "order_date AS at", f"{PURCHASE_STRENGTH} AS strength"
    )
    return (
        event_interactions.unionByName(purchases)
        .dropna()
        .join(shop.sku_products, "sku")
        .drop("sku")
    )


def product_recommendations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = date(2025, 9, 1),
    k: int = 10,
    n_clusters: int = 16,
    seed: int = 42,
) -> DataFrame:
    """Recommend the top `k` unseen products for each user, based on interactions before `cutoff`.

    Products are embedded from all interactions and grouped into clusters (`taste`). A product's score
    is the user's interaction count in its cluster times its share of that cluster's interactions.
    Short lists are padded with popular products. Writes the model to `product_tastes` and the results
    to `recommendations`.
    """
    interactions = _aggregate_interaction_strengths(
        contacts(open_shop(spark, source)).where(col("at") < timestamp_literal(cutoff))
    )
    clusters = _cluster_products(interactions, n_clusters, seed).selectExpr(
        "product_id", f"explode(array(taste, {WHOLE_CATALOGUE})) AS taste"
    )
    user_counts = interactions.groupBy("product_id").agg(
        expr("count(*) AS n_users"), expr("-count(*) AS largest_first")
    )
    products = materialize(
        with_degrees(clusters.join(user_counts, "product_id"), ["taste"], "n_users"),
        "tastes",
    )
    ranked = with_row_number(
        products, ["taste"], ["largest_first", "product_id"], "rank", start=0
    )

    with open_store(spark, target).commit("train") as commit:
        shares = ranked.selectExpr(
            "taste", "rank", "product_id", "n_users / taste_degree AS share"
        )
        model = commit.replace("product_tastes", shares)
        user_cluster_counts = (
            interactions.join(model, "product_id")
            .groupBy("user_id", "taste")
            .agg(expr("count(*) AS n_met"))
        )
        score_expr = f"if(taste = {WHOLE_CATALOGUE}, share - 1, n_met * share) AS score"
        candidates = (
            _candidate_ranks(user_cluster_counts, k)
            .join(model, ["taste", "rank"])
            .selectExpr("*", score_expr)
        )
        scores = (
            union_all([candidates, interactions])
            .groupBy("user_id", "product_id")
            .agg(expr("max(score) AS score"), expr("max(strength) AS strength"))
            .where("strength IS NULL")
        )
        top_k = top_per_group(scores, ["user_id"], "score DESC, product_id", k)
        return commit.replace(
            "recommendations",
            top_k.select("user_id", "position", "product_id", "score"),
        )


def _aggregate_interaction_strengths(interactions: DataFrame) -> DataFrame:
    return materialize(
        interactions.groupBy("user_id", "product_id").agg(
            expr("max(strength) AS strength")
        ),
        "contacts",
    )


def _cluster_products(interactions: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Assign each product in `interactions` to a cluster (`taste`) by running k-means on the embeddings."""
    embeddings = materialize(
        _compute_embeddings(interactions, n_clusters, seed), "embeddings"
    )
    if embeddings.isEmpty():
        return embeddings.selectExpr("product_id", "0 AS taste")
    embeddings = embeddings.withColumn("features", array_to_vector("embedding"))
    return (
        KMeans(k=n_clusters, seed=seed, maxIter=10, predictionCol="taste")
        .fit(embeddings)
        .transform(embeddings)
    )


def _candidate_ranks(user_cluster_counts: DataFrame, k: int) -> DataFrame:
    """Generate a cluster's first n + k ranks for a user who has seen n of its products, covering the top k unseen."""
    last_ranks = user_cluster_counts.selectExpr("*", f"n_met + {k} - 1 AS last")
    blocks = last_ranks.selectExpr(
        "*", f"explode(sequence(0, last, {RANKS_PER_ROW})) AS first"
    )
    blocks = blocks.repartition("user_id", "first")
    return blocks.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {RANKS_PER_ROW - 1}, last))) AS rank",
    )


def product_graph_embeddings(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dimensions: int = 16,
    seed: int = 42,
) -> DataFrame:
    """Write a unit-length embedding per product, such that products with similar users have a large dot product.

    The embeddings are the leading singular vectors of the degree-normalized user-product matrix,
    computed by randomized power iteration (Halko, Martinsson and Tropp, SIAM Review 2011).
    The first singular vector only captures popularity and is dropped.
    """
    embeddings = _compute_embeddings(
        _aggregate_interaction_strengths(contacts(open_shop(spark, source))),
        dimensions,
        seed,
    )
    return open_store(spark, target).replace("product_embeddings", embeddings)


def _compute_embeddings(
    interactions: DataFrame, dimensions: int, seed: int
) -> DataFrame:
    edges = with_degrees(
        interactions, ["user_id", "product_id"], "strength"
    ).selectExpr(
        "user_id",
        "product_id",
        f"strength / sqrt(user_id_degree * (product_id_degree + {PRIOR_DEGREE})) AS weight",
    )
    edges = materialize(edges, "weighted-contacts")

    columns = [f"x{index}" for index in range(dimensions + 1)]
    vectors = (
        edges.select("product_id")
        .distinct()
        .selectExpr(
            "product_id",
            *(
                f"xxhash64(product_id, {int(seed)}, '{name}') / pow(2, 63) AS {name}"
                for name in columns
            ),
        )
    )
    propagate_via_users = build_round_trip_propagator(
        edges, "product_id", "user_id", len(columns)
    )
    for _ in range(POWER_ITERATIONS):
        vectors = materialize(propagate_via_users(vectors), "vectors")

    projection_exprs = (
        " + ".join(
            f"{name} * {weight}D" for name, weight in zip(columns, axis, strict=True)
        )
        for axis in _compute_principal_axes(vectors, columns)[1:]
    )
    return (
        vectors.selectExpr(
            "product_id", f"array({', '.join(projection_exprs)}) AS vector"
        )
        .selectExpr(
            "*", "sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x)) AS length"
        )
        .selectExpr(
            "product_id",
            "transform(vector, x -> float(coalesce(try_divide(x, length), 0))) AS embedding",
        )
    )


def _compute_principal_axes(
    vectors: DataFrame, columns: list[str]
) -> list[list[float]]:
    """Return the column coefficients that yield the singular vectors, each scaled by its eigenvalue, largest first.

    Only the Gram matrix of the columns is collected to the driver.
    """
    inner_products = (
        vectors.selectExpr(*columns, f"posexplode(array({', '.join(columns)}))")
        .groupBy("pos")
        .agg(*(expr(f"sum(col * {name})") for name in columns))
    )
    gram = np.zeros((len(columns), len(columns)))
    for index, *row in inner_products.collect():
        gram[index] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues = np.maximum(
        eigenvalues, max(eigenvalues.max() * 1e-14, np.finfo(float).tiny)
    )
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(columns))]
    )
    return (
        (eigenvectors * eigenvalues ** (1 / (2 * POWER_ITERATIONS) - 1 / 2))
        .T[::-1]
        .tolist()
    )
