"""All chat turns here are made up for the tests."""

from functools import reduce
from itertools import product
from random import Random

import pytest

from tests.llm.plain_repair import build_report
from tests.llm.samples import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
    collect_sorted_rows,
)
from tillhouse.llm.auction import Arc, Auction, collapse_steps
from tillhouse.llm.conversations import (
    repair_conversations,
    build_repair_report,
    repaired_turns,
)
from tillhouse.operators.ordered import SLICE_ROWS_SETTING

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_random_lattice(rng, n_steps):
    def make_arcs():
        return [
            Arc(label, rng.randrange(3), rng.randrange(3))
            for label in "abc"
            if rng.random() < 0.8
        ]

    return [[make_arcs() for _ in range(3)] for _ in range(n_steps)]


def brute_force_shortest_path(steps, origin, goal):
    def extend_paths(paths, step):
        return [
            [*path, arc]
            for path in paths
            for arc in step[path[-1].target if path else origin]
        ]

    paths = [
        path for path in reduce(extend_paths, steps, [[]]) if path[-1].target == goal
    ]
    return min(
        paths, key=lambda path: (sum(arc.cost for arc in path), path), default=None
    )


def test_auction_finds_lexicographically_first_shortest_path_with_optimal_prices():
    rng = Random(0)
    for _ in range(300):
        steps = make_random_lattice(rng, rng.randint(1, 6))
        goal = rng.randrange(3)
        auction = Auction(steps, goal)
        for origin in range(3):
            path = auction.cheapest_path(origin)
            assert path == brute_force_shortest_path(steps, origin, goal)
            assert path is None or auction.prices[0][origin] == sum(
                arc.cost for arc in path
            )
        for step, prices, next_prices in zip(steps, auction.prices, auction.prices[1:]):
            assert all(
                price <= arc.cost + next_prices[arc.target]
                for price, arcs in zip(prices, step)
                for arc in arcs
            )


def test_collapse_steps_preserves_path_costs_and_order():
    rng = Random(1)
    for steps in (make_random_lattice(rng, 4) for _ in range(100)):
        for origin, arcs in enumerate(collapse_steps(steps)):
            paths = sorted(
                filter(
                    None,
                    (
                        brute_force_shortest_path(steps, origin, goal)
                        for goal in range(3)
                    ),
                )
            )
            assert arcs == [
                Arc("", path[-1].target, sum(arc.cost for arc in path))
                for path in paths
            ]


def assert_report_matches_reference(conversations, **options):
    turns_df = make_df(
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns
        ],
        TURNS_SCHEMA,
    )
    ids_df = make_df([(conv_id,) for conv_id in conversations], "conv_id long")
    report = collect_rows(
        build_repair_report(repair_conversations(turns_df, **options), ids_df)
    )
    assert len(report) == len(conversations)
    assert {row[0]: row[1:] for row in report} == {
        conv_id: build_report(turns) for conv_id, turns in conversations.items()
    }


def test_all_conversations_up_to_four_turns_match_reference(spark):
    turn_templates = [
        *product(["system", "user", "assistant", "tool"], ["{}.", "{}"]),
        ("user", " "),
    ]
    sequences = (
        sequence
        for length in range(5)
        for sequence in product(turn_templates, repeat=length)
    )
    conversations = [
        [(n, role, text.format(n)) for n, (role, text) in enumerate(sequence)]
        for sequence in sequences
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        assert_report_matches_reference(dict(enumerate(conversations)))


@pytest.mark.parametrize("block_turns", [8, 64])
def test_handles_edge_case_rows_and_long_conversations_across_block_sizes(
    spark, block_turns
):
    rng = Random(block_turns)

    def make_turn(number):
        role = rng.choice(
            [("user", "assistant")[number % 2]] * 12
            + ["system", "user", "agent", "User", "", None]
        )
        text = rng.choice(
            [f"é{number}!"] * 12
            + [f"{number}", f"{number}? \v\n", "Yes.", "\xa0", "\t", "", None]
        )
        return rng.choice([number] * 20 + [number - 1, number + 5, None]), role, text

    conversations = {
        n: [make_turn(number) for number in range(rng.choice([0, 3, 8, 9, 16, 65]))]
        for n in range(40)
    }
    conversations[None] = [make_turn(number) for number in range(400)]
    conversations[-1] = [(0, "user", "Again.")] * 70 + [
        (1, "assistant", generate_text(0, 100_000))
    ]
    conversations[-2] = [
        (number, "user", f"{number}." if number > 69 else "") for number in range(150)
    ]
    with settings(spark, {SLICE_ROWS_SETTING: 5}):
        assert_report_matches_reference(conversations, block_turns=block_turns)


@pytest.mark.parametrize("batch_rows", [1, 3])
def test_report_is_independent_of_arrow_batch_boundaries(spark, batch_rows):
    blank_turns = [(number, "user", " ") for number in range(4)]
    content_turns = [
        (4, "user", "\nHi!"),
        (5, "assistant", "Héllo."),
        (6, "user", None),
        (7, "user", "So?"),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        assert_report_matches_reference(
            {None: blank_turns + content_turns, 1: blank_turns, 2: [], 3: content_turns}
        )


def test_records_edit_applied_to_each_turn(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (2, "assistant", "Hel"),
    ]
    rows += [(5, "user", "So?"), (6, "tool", "Fine."), (7, "user", "Bye.")]
    turns_df = with_conflicting_columns(
        make_df([(7, *row) for row in rows], TURNS_SCHEMA), "edit", "place", "way"
    )
    edits_df = repair_conversations(turns_df)
    assert collect_rows(
        edits_df.orderBy("step"),
        "turn",
        "edit",
        "cost",
        "fault",
        "gap",
        "is_illegal",
        "original_role",
    ) == [
        (0, "K", 0, None, 0, False, "system"),
        (1, "K", 0, None, 0, False, "user"),
        (1, "D", 3, "duplicate", 0, True, "user"),
        (2, "K", 1, "truncated", 0, False, "assistant"),
        (5, "K", 0, None, 2, False, "user"),
        (6, "R", 2, None, 0, True, "tool"),
        (7, "K", 0, None, 0, True, "user"),
        (None, "I", 2, None, 0, False, None),
    ]
    assert collect_sorted_rows(
        repaired_turns(edits_df), "conv_id", "turn", "role", "text", "place"
    ) == [
        (7, 0, "system", "Be brief.", "mine"),
        (7, 1, "user", "Hi!", "mine"),
        (7, 2, "assistant", "Hel", "mine"),
        (7, 3, "user", "So?", "mine"),
        (7, 4, "assistant", "Fine.", "mine"),
        (7, 5, "user", "Bye.", "mine"),
        (7, 6, "assistant", "", None),
    ]
    assert preserves_conflicting_columns(edits_df.where("edit != 'I'"))
    assert get_physical_plan(edits_df).count("Exchange") == 1


def test_handles_empty_input(spark):
    assert (
        build_repair_report(repair_conversations(make_df([], TURNS_SCHEMA))).collect()
        == []
    )
