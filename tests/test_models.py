"""Tests for the models on held-out data and on sparse, messy or empty training data."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from tests.support import (
    at,
    get_physical_plan,
    collect_rows,
    run_sql,
    collect_sorted_rows,
)
from tillhouse import Shop, Store, open_shop
from tillhouse.models.demand import demand_forecast, reorder_suggestions
from tillhouse.models.propensity import (
    cart_conversion_model,
    repeat_purchase_model,
    return_risk_model,
)
from tillhouse.models.segments import RFM_COLUMNS, customer_segments
from tillhouse.models.tastes import product_graph_embeddings, product_recommendations
from tillhouse.sources.scratch import materialize

EXPECTED_LABEL_QUERIES = {
    cart_conversion_model: """SELECT cart_id, status = 'converted' FROM carts
        WHERE created_at >= '2025-08-15' AND status IN ('converted', 'abandoned') AND len(cart_items) > 0""",
    return_risk_model: """SELECT order_item_id, order_item_id IN (SELECT order_item_id FROM return_items)
        FROM order_items JOIN shop_orders USING (order_id) WHERE order_date >= '2025-07-01'""",
    repeat_purchase_model: """SELECT user_id, bool_or(order_date >= '2025-09-01' AND order_date < '2025-10-01')
        FROM shop_orders GROUP BY ALL HAVING min(order_date) < '2025-09-01'""",
}
FIRST_INTERACTIONS_SQL = """
    SELECT user_id, product_id, min(time) < '2025-09-01'
    FROM (SELECT user_id, sku, created_at AS time FROM event_log WHERE event_type IN ('view', 'cart_add')
          UNION ALL SELECT user_id, sku, order_date FROM order_items JOIN shop_orders USING (order_id))
    JOIN product_variants USING (sku) WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL"""


@pytest.fixture(params=["messy_shop", "empty_shop"])
def odd_shop(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("model", "least_area"),
    [
        (cart_conversion_model, 0.69),
        (return_risk_model, 0.65),
        (repeat_purchase_model, 0.74),
    ],
)
def test_holdout_predictions_meet_min_auc_and_match_positive_rate(
    spark, large_shop, target, model, least_area
):
    scores = model(spark, large_shop, target).toPandas()
    labels = scores.iloc[:, 1]
    ranks = scores.probability.rank()
    auc = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert auc >= least_area
    assert scores.probability.mean() == pytest.approx(labels.mean(), abs=0.03)

    store = Store(spark, target)
    assert collect_rows(store.read("quality"), "n_rows", "roc_auc") == [
        (len(scores), pytest.approx(auc, abs=0.002))
    ]
    assert PipelineModel.load(*store.paths("model")).stages


@pytest.mark.parametrize("model", EXPECTED_LABEL_QUERIES)
def test_scores_every_eligible_row_of_messy_or_empty_input(spark, odd_shop, model):
    scores = collect_sorted_rows(model(spark, odd_shop))
    assert [row[:2] for row in scores] == collect_sorted_rows(
        run_sql(odd_shop, EXPECTED_LABEL_QUERIES[model])
    )
    assert all(0 <= probability <= 1 for _, _, probability in scores)


def all_later_carts_abandoned(shop):
    status = expr(
        "if(created_at >= '2025-08-15' AND status = 'converted', 'abandoned', status)"
    )
    return {"carts": shop.carts.withColumn("status", status)}


def no_later_returns(shop):
    holdout_items_df = shop.order_items.join(
        shop.orders.where("order_date >= '2025-07-01'"), "order_id"
    )
    return {
        "return_items": shop.return_items.join(
            holdout_items_df, "order_item_id", "anti"
        )
    }


def no_later_activity(shop):
    return {
        "shop_orders": shop.orders.where("order_date < '2025-09-01'"),
        "shop_sessions": shop.sessions.where("created_at < '2025-09-01'"),
    }


@pytest.mark.parametrize(
    ("model", "other_future"),
    [
        (cart_conversion_model, all_later_carts_abandoned),
        (return_risk_model, no_later_returns),
        (repeat_purchase_model, no_later_activity),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, messy_shop, model, other_future
):
    shop = open_shop(spark, messy_shop)
    overrides = other_future(shop)
    baseline_scores = collect_sorted_rows(model(spark, shop))
    altered_scores = collect_sorted_rows(
        model(
            spark,
            Shop(
                spark,
                lambda name: overrides[name] if name in overrides else shop.table(name),
            ),
        )
    )
    assert any(label for _, label, _ in baseline_scores)
    assert altered_scores == [
        (key, False, pytest.approx(probability, abs=1e-9))
        for key, _, probability in baseline_scores
    ]


def test_segments_have_low_inertia_and_match_saved_scaling_and_centroids(
    spark, large_shop, target
):
    buyers = customer_segments(spark, large_shop, target).toPandas()
    store = Store(spark, target)
    feature_columns = list(RFM_COLUMNS)
    scaling = store.read("scaling").toPandas().set_index("measure").loc[feature_columns]
    points = (
        np.log1p(buyers[feature_columns].astype(float)) - scaling["mean"]
    ) / scaling["deviation"]
    assert np.allclose(points.mean(), 0) and np.allclose(points.var(ddof=0), 1)

    inertia = (
        ((points - points.groupby(buyers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert sorted(set(buyers.segment)) == [0, 1, 2, 3, 4]
    assert inertia <= 0.32 * (points**2).to_numpy().sum()

    centroids = (
        store.read("centres")
        .toPandas()
        .sort_values("segment")[feature_columns]
        .to_numpy()
    )
    assert (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == buyers.segment
    ).all()


def test_segments_handle_messy_or_empty_input(spark, odd_shop):
    query = """SELECT user_id, greatest(DATE '2025-09-30' - max(order_date)::DATE, 0), count(*),
                      greatest(sum(total_amount), 0)
               FROM shop_orders WHERE order_date IS NOT NULL GROUP BY user_id"""
    assert [
        row[:4] for row in collect_sorted_rows(customer_segments(spark, odd_shop))
    ] == collect_sorted_rows(run_sql(odd_shop, query))


def test_identical_buyers_share_a_segment(spark, shop_of):
    shop = shop_of(
        shop_orders=[
            {"user_id": user_id, "order_date": at("2025-05-01")} for user_id in range(7)
        ]
    )
    assert collect_rows(customer_segments(spark, shop), "segment") == [(0,)] * 7


def test_forecast_beats_naive_baseline_without_leakage(spark, large_shop, target):
    forecasts = (
        demand_forecast(spark, large_shop, target).toPandas().sort_values("product_id")
    )
    actual = forecasts.actual_units
    error_ratio = (forecasts.forecast_units - actual).abs().sum() / (
        forecasts.previous_units - actual
    ).abs().sum()
    assert error_ratio <= 0.9
    assert forecasts.forecast_units.sum() == pytest.approx(actual.sum(), rel=0.1)
    assert collect_rows(Store(spark, target).read("forecast_error"), "error_ratio") == [
        (pytest.approx(error_ratio),)
    ]

    shop = open_shop(spark, large_shop)
    train_orders_df = shop.orders.where("order_date < '2025-09-03'")
    train_shop = Shop.of(
        spark,
        shop_orders=train_orders_df,
        order_items=shop.order_items,
        product_variants=shop.variants,
    )
    train_only_forecasts = (
        demand_forecast(spark, train_shop).toPandas().sort_values("product_id")
    )
    assert np.allclose(train_only_forecasts.forecast_units, forecasts.forecast_units)


def test_forecasts_handle_messy_or_empty_input(spark, odd_shop):
    query = """SELECT product_id, sum(if(order_date >= '2025-08-03' AND order_date < '2025-08-31', quantity, 0)),
                      sum(if(order_date >= '2025-08-31' AND order_date < '2025-09-28', quantity, 0))
               FROM order_items JOIN shop_orders USING (order_id) JOIN product_variants USING (sku)
               WHERE quantity > 0 GROUP BY ALL HAVING min(order_date) < '2025-08-31'"""
    forecasts = collect_sorted_rows(
        demand_forecast(spark, odd_shop, cutoff=date(2025, 8, 31))
    )
    assert [row[:3] for row in forecasts] == collect_sorted_rows(
        run_sql(odd_shop, query)
    )
    assert all(0 <= row[3] < float("inf") for row in forecasts)


def get_validated_recommendations(spark, shop):
    """Check that recommendations are complete and unseen; return recommended, train and holdout products by user."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for user, product, is_train in collect_rows(run_sql(shop, FIRST_INTERACTIONS_SQL)):
        (train if is_train else holdout)[user].add(product)
    for user, *entry in collect_sorted_rows(product_recommendations(spark, shop)):
        recommendations[user].append(entry)

    candidates = set().union(*train.values())
    assert recommendations.keys() <= train.keys()
    for user, seen in train.items():
        expected_count = min(10, len(candidates) - len(seen))
        assert [position for position, _, _ in recommendations[user]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(
                {
                    product
                    for _, product, _ in recommendations[user]
                    if product in candidates and product not in seen
                }
            )
            == expected_count
        )
        assert recommendations[user] == sorted(
            recommendations[user], key=lambda entry: -entry[2]
        )
    return (
        {
            user: {product for _, product, _ in entries}
            for user, entries in recommendations.items()
        },
        train,
        holdout,
    )


def test_recommendations_beat_popularity_baseline(spark, small_shop):
    recommendations, train, holdout = get_validated_recommendations(spark, small_shop)
    popular_products = [
        product
        for product, _ in Counter(
            p for seen in train.values() for p in seen
        ).most_common()
    ]
    hits = sum(bool(holdout[user] & recommendations[user]) for user in train)
    baseline_hits = sum(
        bool(
            holdout[user].intersection(
                islice((p for p in popular_products if p not in seen), 10)
            )
        )
        for user, seen in train.items()
    )
    assert hits >= 1.3 * baseline_hits > 0


def test_recommendations_handle_users_with_few_unseen_products(spark, odd_shop):
    get_validated_recommendations(spark, odd_shop)


def test_recommendation_training_avoids_shuffling_a_vector_per_interaction(
    spark, shop_of, monkeypatch
):
    views = [
        {"user_id": user, "sku": str(product), "created_at": at("2025-05-01")}
        for user in range(40)
        for product in range(user % 2, 30, 2)
    ]
    shop = shop_of(
        product_variants=[{"sku": str(id_), "product_id": id_} for id_ in range(30)],
        event_log=views,
    )
    plans = {}

    def capture_plan_and_materialize(df, label):
        plans[label] = get_physical_plan(df)
        return materialize(df, label)

    monkeypatch.setattr("tillhouse.operators.round_trips.MIN_LINKS", 1)
    monkeypatch.setattr(
        "tillhouse.models.tastes.materialize", capture_plan_and_materialize
    )
    get_validated_recommendations(spark, shop)
    assert (
        "hashpartitioning(user_id" not in plans["vectors"]
        and "FlatMapCoGroupsInArrow" in plans["vectors"]
    )


def test_embeddings_cluster_products_viewed_by_the_same_users(spark, shop_of):
    rng = Random(1)
    views = [
        {"user_id": user, "sku": str(product), "created_at": at("2025-05-01")}
        for user in range(400)
        for product in [*rng.sample(range(user % 4, 80, 4), 7), rng.randrange(80)]
    ]
    shop = shop_of(
        product_variants=[{"sku": str(id_), "product_id": id_} for id_ in range(80)],
        event_log=views,
    )
    vectors = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(product_graph_embeddings(spark, shop))
        ]
    )
    assert vectors.shape == (80, 16)
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    nearest_neighbors = np.argsort(-vectors @ vectors.T)[:, 1:6]
    assert (nearest_neighbors % 4 == np.arange(80)[:, None] % 4).mean() >= 0.95


def test_embeddings_handle_messy_or_empty_input(spark, odd_shop):
    embeddings = collect_sorted_rows(
        product_graph_embeddings(spark, odd_shop, dimensions=24)
    )
    assert [product for product, _ in embeddings] == sorted(
        {row[1] for row in collect_rows(run_sql(odd_shop, FIRST_INTERACTIONS_SQL))}
    )
    assert all(np.linalg.norm(vector) == pytest.approx(1) for _, vector in embeddings)


def test_sku_forecasts_beat_naive_baseline_and_only_shortages_are_stored(
    spark, large_shop, target
):
    query = """SELECT sku, sum(if(order_date >= '2025-08-06' AND order_date < '2025-09-03', quantity, 0))::INT AS past,
                      sum(if(order_date >= '2025-09-03' AND order_date < '2025-10-01', quantity, 0))::INT AS after
               FROM order_items JOIN shop_orders USING (order_id) WHERE quantity > 0 GROUP BY ALL"""
    skus = (
        reorder_suggestions(spark, large_shop, target)
        .toPandas()
        .merge(run_sql(large_shop, query).to_pandas())
    )
    assert (skus.forecast_units - skus.after).abs().sum() <= 0.95 * (
        skus.past - skus.after
    ).abs().sum()
    assert (
        Store(spark, target).read("reorder_list").count()
        == (skus.forecast_units > skus.closing_stock).sum()
        > 0
    )
