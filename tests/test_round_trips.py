import numpy as np
import pytest

from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tillhouse.operators.round_trips import build_round_trip_propagator


@pytest.mark.parametrize("block_values", [400, 1 << 20], ids=["with a hub", "without"])
def test_round_trip_multiplies_by_weight_matrix_and_its_transpose(
    spark, monkeypatch, block_values
):
    monkeypatch.setattr("tillhouse.operators.round_trips.BLOCK_VALUES", block_values)
    monkeypatch.setattr("tillhouse.operators.round_trips.MIN_LINKS", 1)
    rng = np.random.default_rng(0)
    weights = rng.random((60, 30)) * (rng.random((60, 30)) < 0.1)
    values = rng.normal(size=(30, 2))
    weights[0] = 0.5
    edges = [
        (user, product, weights[user, product])
        for user, product in np.argwhere(weights).tolist()
    ]
    vectors_df = make_df(
        [(product, *vector) for product, vector in enumerate(values)],
        "product long, a double, b double",
    )
    propagate = build_round_trip_propagator(
        make_df(edges, "user_id long, product long, weight double"),
        "product",
        "user_id",
        2,
    )
    expected = np.column_stack([np.arange(30), weights.T @ weights @ values])
    assert np.allclose(
        collect_sorted_rows(propagate(vectors_df)), expected, rtol=1e-12, atol=1e-12
    )


def test_small_graph_skips_block_multiplication(spark):
    propagate = build_round_trip_propagator(
        make_df([(1, 7, 2.0)], "user_id long, product long, weight double"),
        "product",
        "user_id",
        1,
    )
    result_df = propagate(make_df([(7, 3.0)], "product long, a double"))
    assert collect_sorted_rows(result_df) == [
        (7, 12.0)
    ] and "InArrow" not in get_physical_plan(result_df)
