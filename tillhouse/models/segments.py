"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
    posexplode,
    try_divide,
)

from tillhouse.defaults import REPORT_DATE
from tillhouse.functions.utc import utc_date
from tillhouse.operators.relational import single_row_df
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize_with_aggregate
from tillhouse.sources.shop import Source, open_shop
from tillhouse.sources.store import open_store

RFM_COLUMNS = ("recency_days", "n_orders", "spend")
N_INIT = 3


def customer_segments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    report_date: date = REPORT_DATE,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster buyers into `k` segments using k-means on log-transformed, standardized RFM features.

    Saves the `scaling` and `centres` tables, which are sufficient to assign a new customer to a segment.
    """
    buyers = (
        open_shop(spark, source)
        .orders.where("order_date IS NOT NULL")
        .groupBy("user_id")
        .agg(
            greatest(
                datediff(lit(report_date), utc_date("max(order_date)")), lit(0)
            ).alias("recency_days"),
            expr("count(*) AS n_orders"),
            expr("greatest(sum(total_amount), 0) AS spend"),
        )
    )
    buyers, n_buyers = materialize_with_aggregate(buyers, "buyers", "count(*)")
    if not n_buyers:
        return buyers.selectExpr("*", "int(NULL) AS segment")

    with open_store(spark, target).commit("train") as commit:
        log_features = buyers.selectExpr(
            *(f"log1p({name}) AS {name}" for name in RFM_COLUMNS)
        )
        scaling = (
            log_features.unpivot([], list(RFM_COLUMNS), "measure", "value")
            .groupBy("measure")
            .agg(
                expr("avg(value) AS mean"),
                expr("if(min(value) < max(value), stddev_pop(value), 0) AS deviation"),
            )
        )
        stats = {
            row.measure: row for row in commit.replace("scaling", scaling).collect()
        }
        standardized = (
            coalesce(
                try_divide(log1p(name) - stats[name].mean, lit(stats[name].deviation)),
                lit(0.0),
            )
            for name in RFM_COLUMNS
        )
        features_df = buyers.withColumn(
            "features", array_to_vector(array(*standardized))
        )

        model = _fit_best_kmeans(features_df, k, seed)
        centroids = lit([centroid.tolist() for centroid in model.clusterCenters()])
        commit.replace(
            "centres",
            single_row_df(spark)
            .select(posexplode(centroids))
            .selectExpr(
                "pos AS segment",
                *(f"col[{index}] AS {name}" for index, name in enumerate(RFM_COLUMNS)),
            ),
        )
        return commit.replace("segments", model.transform(features_df).drop("features"))


def _fit_best_kmeans(features_df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means with several initializations and return the model with the lowest training cost.

    A single run may devote a whole cluster to one outlier, such as a trade account.
    """

    def fit(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed + seed_offset, tol=0.01, predictionCol="segment"
        ).fit(features_df)

    models = run_concurrently(features_df.sparkSession, fit, range(N_INIT)).values()
    return min(models, key=lambda model: model.summary.trainingCost)
