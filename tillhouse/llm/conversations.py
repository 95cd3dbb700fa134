"""Repair the turn structure of chat conversations with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn
pairs. The turns and the states of this state machine form a lattice whose arcs are edits.
The auction algorithm finds its shortest path; see `auction`.

Each subproblem is limited to one block of turns. For longer conversations, each block is collapsed
into one step of a coarser lattice, which is solved recursively to find the block's start and end
states. The result is identical to running a single auction over all turns.
"""

import json
from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_string,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    rtrim,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import binary_array, flatten_bytes
from tillhouse.llm.auction import Arc, Auction, Step, collapse_steps
from tillhouse.llm.corpus import (
    digest,
    map_in_arrow,
    is_filled,
    unpack_row,
    text_or_empty,
    with_computed_columns,
)
from tillhouse.operators.ordered import with_previous, with_row_number
from tillhouse.operators.relational import join_summary
from tillhouse.session import apply_scale_settings
from tillhouse.sources.scratch import materialize, materialize_with_aggregate

# Costs of keep, reassign role, delete and insert, plus the penalty for retaining a truncated turn.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Indexed by state: the next state for each role initial, and the role that an edit may assign.
TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
EXPECTED_ROLE = ("user", "user", "assistant", "user")

FAULTS = ("blank", "duplicate", "truncated")
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")


def repair_conversations(turns: DataFrame, block_turns: int = 64) -> DataFrame:
    """Compute the minimum-cost repair of each conversation and return one row per edit.

    The input requires `conv_id`, `turn`, `role` and `text` columns.

    A turn's `fault` is the first that applies: blank; duplicate of an earlier role and text; or
    truncated, if it does not end in ".", "!" or "?". Its `edit` is K (keep), R (reassign to the
    expected role) or D (delete). Blank and duplicate turns are always deleted. Edit I inserts an
    empty turn. Roles are matched by their first letter. Cost ties are broken by taking the edit
    sequence that sorts first in ASCII order. The non-D rows, ordered by `step`, form the repaired
    conversation.

    Each row also includes `cost`, `original_role`, `gap` (how many turn numbers are missing before
    it) and `is_illegal` (whether the transition from the previous role is invalid). `block_turns`
    does not affect the result.

    Turns are ordered by `turn`, nulls first, then by role and text. Null text is treated as blank,
    and a null or empty role is never valid. Repeated rows count as duplicates. Rows with a null
    `conv_id` form one conversation. Empty input produces empty output. Other columns are passed
    through and are null in inserted rows; any that share a name with an added column are overwritten.
    """
    if block_turns < 2:
        raise ValueError("block_turns must be at least 2")
    apply_scale_settings(turns.sparkSession)
    packed_df = turns.select(
        struct("*").withField("text", lit("")).alias("row"),
        struct("conv_id").alias("key"),
        col("turn").cast("long").alias("turn"),
        "role",
        "text",
    )
    sizes_df = (
        packed_df.groupBy("key")
        .agg(F.count("*").alias("size"))
        .where(col("size") > block_turns)
    )
    sizes_df, max_turns = materialize_with_aggregate(
        sizes_df, "long-conversations", "max(size)"
    )
    if not max_turns:
        return _compute_edits(_build_short_conversation_blocks(packed_df))
    long_blocks_df = _build_long_conversation_blocks(
        packed_df.join(sizes_df, "key"), max_turns, block_turns
    )
    return _compute_edits(
        _build_short_conversation_blocks(
            packed_df.join(sizes_df, "key", "anti")
        ).unionByName(long_blocks_df)
    )


def repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the non-deleted turns from `repair_conversations`, with `turn` renumbered consecutively from 0."""
    retained_df = edits.where("edit != 'D'").select(
        struct("*").alias("row"), "conv_id", "step"
    )
    numbered_df = with_row_number(
        materialize(retained_df, "repaired-turns"),
        ["conv_id"],
        ["step"],
        "place",
        start=0,
    )
    return unpack_row(numbered_df, turn=col("place"))


def build_repair_report(
    edits: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's fault counts, repair cost, edit sequence (`audit`) and digest of the repaired turns.

    The digest covers "role:text" lines. It must be computed in order, so a conversation's edits are
    streamed through a single task, which buffers only the audit string. Every `conv_id` in
    `conversations` is included; those without turns get zero counts and the digest of an empty string.
    """
    counts = [
        col("gap"),
        *(col("fault") == fault for fault in FAULTS),
        col("is_illegal"),
        col("cost"),
    ]
    line = when(col("edit") != "D", concat(lit("\n"), "role", lit(":"), "text"))
    df = edits.select(
        "conv_id",
        "step",
        "edit",
        coalesce(line, lit("")).cast("binary").alias("line"),
        *(
            coalesce(count.cast("long"), lit(0)).alias(name)
            for name, count in zip(_COUNT_COLUMNS, counts)
        ),
    )
    if conversations is not None:
        default_exprs = "0L", "''", "X''", *(f"0L AS {name}" for name in _COUNT_COLUMNS)
        df = df.union(
            conversations.select("conv_id")
            .distinct()
            .selectExpr("conv_id", *default_exprs)
        )
    summary_ddl = f"{', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, audit string, repaired_sha256 string"
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(summary_ddl)])
    return map_in_arrow(
        df.repartition("conv_id").sortWithinPartitions("conv_id", "step"),
        _summarize,
        schema,
    )


def _build_short_conversation_blocks(df: DataFrame) -> DataFrame:
    """Apply `_build_blocks` to conversations that fit in one block. All windows share a single shuffle."""
    window = Window.partitionBy("key").orderBy("turn", "role", "text")
    numbered_df = df.select(
        "*",
        (row_number().over(window) - 1).cast("long").alias("place"),
        F.count("*")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("size"),
        lag(struct("turn", "role")).over(window).alias("previous"),
    )
    first_position = F.min("place").over(Window.partitionBy("key", "role", "text"))
    return _build_blocks(
        numbered_df.select(
            "*",
            first_position.alias("first_place"),
            expr("0L AS block"),
            _conversation_boundary_states(),
        )
    )


def _build_long_conversation_blocks(
    df: DataFrame, max_turns: int, block_turns: int
) -> DataFrame:
    """Apply `_build_blocks` to conversations of any length.

    Avoids collecting a whole conversation, or all duplicates of a turn, in a single task.
    """
    order_by = ["turn", "role", "text", "copy"]
    df = materialize(df.withColumn("copy", monotonically_increasing_id()), "long-turns")
    numbered_df = with_row_number(df, ["key"], order_by, "place", start=0)
    numbered_df = materialize(
        numbered_df.withColumn(
            "content", struct("role", digest(col("text")).alias("text"))
        ),
        "placed",
    )
    metadata_df = numbered_df.select(
        "key",
        "place",
        "size",
        "turn",
        "role",
        "content",
        _detect_text_fault().alias("text_fault"),
    )
    first_seen_df = metadata_df.groupBy("key", "content").agg(
        F.min("place").alias("first_place")
    )
    metadata_df = with_previous(
        metadata_df, ["key"], ["place"], "struct(turn, role)", "previous"
    )
    metadata_df = join_summary(
        metadata_df, first_seen_df, ["key", "content"]
    ).withColumn("block", expr(f"place div {block_turns}"))
    metadata_df = materialize(metadata_df.drop("content"), "long-outlines")

    shapes_df = metadata_df.groupBy("key", "block").agg(
        array_join(_collect_ordered("place", _encode_turn_kind()), " ").alias("shape")
    )
    steps_df = with_computed_columns(
        shapes_df, col("shape"), _collapse_shapes, "step string"
    )
    boundaries_df = _find_boundary_states(
        steps_df.selectExpr("key", "block AS place", "step"),
        -(-max_turns // block_turns),
        block_turns,
    )
    context_df = metadata_df.join(
        boundaries_df.withColumnRenamed("place", "block"), ["key", "block"]
    )
    context_df = context_df.select(
        "key", "place", "previous", "first_place", "block", "way"
    )
    return _build_blocks(numbered_df.join(context_df, ["key", "place"]))


def _find_boundary_states(
    steps_df: DataFrame, max_steps: int, block_size: int
) -> DataFrame:
    """Find the shortest path's start and end states (`way`) for each step, identified by `key` and `place`."""
    lattices_df = steps_df.groupBy(
        "key", expr(f"place div {block_size}").alias("block")
    ).agg(
        format_string(
            "[%s]", array_join(_collect_ordered("place", col("step")), ",")
        ).alias("lattice")
    )
    if max_steps <= block_size:
        lattices_df = lattices_df.select("*", _conversation_boundary_states())
    else:
        lattices_df = materialize(lattices_df, "lattices")
        collapsed_df = with_computed_columns(
            lattices_df, col("lattice"), _collapse_lattices, "step string"
        )
        boundaries_df = _find_boundary_states(
            collapsed_df.selectExpr("key", "block AS place", "step"),
            -(-max_steps // block_size),
            block_size,
        )
        lattices_df = lattices_df.join(
            boundaries_df.withColumnRenamed("place", "block"), ["key", "block"]
        )
    problem = format_string("[%s,%d,%d]", "lattice", "way.origin", "way.goal")
    solved_df = with_computed_columns(
        lattices_df,
        problem,
        _solve_boundary_states,
        "ways array<struct<origin: int, goal: int>>",
    )
    boundaries_df = solved_df.select(
        "key", "block", posexplode("ways").alias("offset", "way")
    )
    return materialize(
        boundaries_df.selectExpr(
            "key", f"block * {block_size} + `offset` AS place", "way"
        ),
        "ways",
    )


def _conversation_boundary_states() -> Column:
    """Return the start and end states of a whole conversation.

    Both are START, because the last turn's step maps every accepting state to START.
    """
    return struct(lit(START).alias("origin"), lit(START).alias("goal")).alias("way")


def _collect_ordered(order_col: str, value: Column) -> Column:
    return sort_array(collect_list(struct(order_col, value.alias("value"))))["value"]


def _detect_text_fault() -> Column:
    trimmed = rtrim(col("text"), lit(" \t\n\v\f\r"))
    has_end_punctuation = (
        trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    )
    return when(~is_filled(text_or_empty()), "blank").when(
        ~has_end_punctuation, "truncated"
    )


def _detect_turn_fault() -> Column:
    return expr(
        "if(NOT text_fault <=> 'blank' AND first_place < place, 'duplicate', text_fault)"
    )


def _encode_turn_kind() -> Column:
    """Encode a turn for the lattice as three characters: role initial, fault initial and last-turn flag."""
    role_initial = expr("if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '-')")
    return concat(
        role_initial,
        coalesce(_detect_turn_fault().substr(1, 1), lit("-")),
        expr("if(place = size - 1, '$', '-')"),
    )


def _build_blocks(df: DataFrame) -> DataFrame:
    """Annotate each turn with its validation results and solver input.

    `problem` encodes the turn's offset in its block, the block's boundary states and all of its turn kinds.
    """
    window = Window.partitionBy("key", "block").orderBy("place")
    kinds = collect_list(_encode_turn_kind()).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    role_transition = "concat(left(previous.role, 1), left(role, 1))"
    return df.withColumn("text_fault", _detect_text_fault()).select(
        "row",
        "text",
        "place",
        _detect_turn_fault().alias("fault"),
        expr("greatest(try_subtract(turn, previous.turn) - 1, 0) AS gap"),
        expr(
            f"place > 0 AND ({role_transition} IN ('su', 'ua', 'au')) IS NOT TRUE AS is_illegal"
        ),
        concat_ws(
            " ", row_number().over(window) - 1, "way.origin", "way.goal", kinds
        ).alias("problem"),
    )


def _compute_edits(blocks_df: DataFrame) -> DataFrame:
    schema = "edits array<struct<edit: string, due_role: string, cost: long>>"
    solved_df = with_computed_columns(
        blocks_df, col("problem"), _solve_turn_edits, schema
    )
    edits_df = solved_df.select("*", posexplode("edits").alias("number", "one")).select(
        "*", "one.*"
    )
    is_original = col("edit") != "I"
    return unpack_row(
        edits_df.withColumns(
            {"conv_id": col("row.conv_id"), "row": when(is_original, col("row"))}
        ),
        conv_id=col("conv_id"),
        role=coalesce("due_role", "row.role"),
        text=when(is_original, col("text")).otherwise(""),
        # A turn has at most one insertion before it and two after it.
        step=col("place") * 4 + col("number"),
        edit=col("edit"),
        cost=col("cost"),
        original_role=col("row.role"),
        fault=when(is_original, col("fault")),
        gap=when(is_original, col("gap")).otherwise(0),
        is_illegal=is_original & col("is_illegal"),
    )


def _apply_edits(
    label: str, state: int, kind: str
) -> tuple[list[tuple[str, str | None, int]], int | None]:
    """Return (edit, assigned role, cost) for each edit in `label`, and the resulting state (None if invalid)."""
    role_initial, fault, _ = kind
    edits = []
    for edit in label:
        role = EXPECTED_ROLE[state] if edit in "IR" else None
        edits.append(
            (
                edit,
                role,
                EDIT_COSTS[edit] + TRUNCATION_COST * (edit in "KR" and fault == "t"),
            )
        )
        state = (
            state if edit == "D" else TRANSITIONS[state].get((role or role_initial)[0])
        )
        if state is None or edit in "KR" and fault in "bd":
            return edits, None
    return edits, state


@cache
def _build_lattice_step(kind: str) -> Step:
    """Build the lattice arcs for one turn.

    Two insertions before a turn are never optimal, and an insertion before a deletion is equivalent
    to one after it, so both cases are omitted.
    """
    is_last = kind.endswith("$")
    labels = [
        base + suffix
        for base in ("D", "IK", "IR", "K", "R")
        for suffix in ("", "I", "II")[: 1 + 2 * is_last]
    ]
    step = [[] for _ in STATES]
    for state in STATES:
        for label in labels:
            edits, target = _apply_edits(label, state, kind)
            if target in ((START, AFTER_ASSISTANT) if is_last else STATES):
                step[state].append(
                    Arc(
                        label,
                        START if is_last else target,
                        sum(cost for *_, cost in edits),
                    )
                )
    return step


@lru_cache(maxsize=4096)
def _solve_block_edits(problem: str) -> list[list[tuple[str, str | None, int]]]:
    """Return the edits for each turn in a block. Cached because most conversations follow one of a few patterns."""
    origin, goal, *kinds = problem.split()
    path = Auction(
        [_build_lattice_step(kind) for kind in kinds], int(goal)
    ).cheapest_path(int(origin))
    states = [int(origin), *(arc.target for arc in path)]
    return [
        _apply_edits(arc.label, state, kind)[0]
        for arc, state, kind in zip(path, states, kinds)
    ]


def _solve_turn_edits(problems: pa.Array) -> list[pa.Array]:
    """Return the edits for each turn, solving and converting each distinct problem only once per batch."""
    encoded = problems.dictionary_encode()
    parts = (problem.split(" ", 1) for problem in encoded.dictionary.to_pylist())
    edit_type = pa.struct(
        {"edit": pa.string(), "due_role": pa.string(), "cost": pa.int64()}
    )
    edits = pa.array(
        [_solve_block_edits(block)[int(offset)] for offset, block in parts],
        pa.list_(edit_type),
    )
    return [edits.take(encoded.indices)]


def _collapse_shapes(shapes: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            json.dumps(collapse_steps(list(map(_build_lattice_step, shape.split()))))
            for shape in shapes.to_pylist()
        )
    ]


def _collapse_lattices(lattices: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            json.dumps(collapse_steps(_parse_lattice(json.loads(lattice))))
            for lattice in lattices.to_pylist()
        )
    ]


def _solve_boundary_states(problems: pa.Array) -> list[pa.Array]:
    boundaries = []
    for lattice, origin, goal in map(json.loads, problems.to_pylist()):
        targets = [
            arc.target
            for arc in Auction(_parse_lattice(lattice), goal).cheapest_path(origin)
        ]
        boundaries.append(list(zip([origin, *targets], targets)))
    return [
        pa.array(
            boundaries, pa.list_(pa.struct({"origin": pa.int32(), "goal": pa.int32()}))
        )
    ]


def _parse_lattice(lattice: list) -> list[Step]:
    return [[[Arc(*arc) for arc in arcs] for arcs in step] for step in lattice]


class _RepairSummary:
    """Running totals for one conversation's edits."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self._counts = [0] * len(_COUNT_COLUMNS)
        self._audit = bytearray()
        self._digest = sha256()
        self._has_lines = False

    def add(self, audit: bytes, lines: bytes, counts: list[int]) -> None:
        """Accumulate the next chunk of edits. Each line starts with a newline, which is stripped from the very first."""
        self._counts = [total + count for total, count in zip(self._counts, counts)]
        self._audit += audit
        self._digest.update(lines if self._has_lines else lines[1:])
        self._has_lines |= bool(lines)

    def values(self) -> tuple:
        return (
            self.conv_id,
            *self._counts,
            self._audit.decode(),
            self._digest.hexdigest(),
        )


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(completed: list[_RepairSummary]) -> pa.RecordBatch:
        conv_ids, *columns = zip(*(summary.values() for summary in completed))
        names = ["conv_id", *_COUNT_COLUMNS, "audit", "repaired_sha256"]
        return pa.record_batch(
            [pa.array(conv_ids, batch["conv_id"].type), *map(pa.array, columns)], names
        )

    summaries = []
    for batch in batches:
        boundaries = np.append(
            0, pc.run_end_encode(batch["conv_id"]).run_ends.to_numpy()
        )
        audits, lines = (_joined(batch[name], boundaries) for name in ("edit", "line"))
        counts = np.column_stack(
            [
                np.add.reduceat(batch[name].to_numpy(), boundaries[:-1])
                for name in _COUNT_COLUMNS
            ]
        )
        for conv_id, *chunk in zip(
            batch["conv_id"].take(boundaries[:-1]).to_pylist(),
            audits,
            lines,
            counts.tolist(),
        ):
            if not summaries or summaries[-1].conv_id != conv_id:
                summaries.append(_RepairSummary(conv_id))
            summaries[-1].add(*chunk)
        if len(summaries) > 1:
            yield to_record_batch(summaries[:-1])
            del summaries[:-1]
    if summaries:
        yield to_record_batch(summaries)


def _joined(values: pa.Array, boundaries: np.ndarray) -> list[bytes]:
    """Concatenate the values between each pair of consecutive boundaries."""
    data, offsets = flatten_bytes(values)
    return binary_array(data, offsets[boundaries]).to_pylist()
