"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraphs. SQL only.

A sketch is three rows of cells. Each distinct paragraph's 64-bit digest is added to one cell per
row, and a cell keeps a count, the XOR of its digests and the XOR of their checksums. Subtracting two
sketches cancels all common paragraphs, however many. A cell left with a single digest gives it
away, and taking that out of its other cells frees more. See Eppstein, Goodrich, Uyeda and Varghese,
"What's the Difference? Efficient Set Reconciliation without Prior Context" (2011).

A digest covers its whole paragraph, so it cannot tell a revision from an unrelated text. Hashes of
the paragraph's two ends therefore travel with it through the cells: a removed and an added paragraph
that open alike, or close alike, are one paragraph that was revised.

A paragraph is a line that is not blank. Everything here works within a row, with no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    get,
    greatest,
    left,
    lit,
    pmod,
    right,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import non_blank_lines, let, text_or_empty

N_SKETCH_ROWS = 3
CELLS_PER_ROW = 12
PEELING_ROUNDS = 24
MAX_DOUBLINGS = 22
AFFIX_CHARS = 24

_CELL_FIELDS = ("n", "digest", "checksum", "ends")
_CELLS_SCHEMA = "array<struct<n: long, digest: long, checksum: long, ends: long>>"
_CHANGES_SCHEMA = """struct<
    is_complete: boolean, removed: array<long>, added: array<long>, n_revised: int, likeness: double, n_cells: int
>"""


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    row_cells: int = CELLS_PER_ROW,
) -> DataFrame:
    """Add the sketch of a text column as a string. Texts with the same set of paragraphs have the same.

    Each row is handled on its own and whole, whatever its other columns hold. A null text is empty,
    and an empty table gives an empty table.
    """
    cells = let(
        _hash_paragraphs(text_or_empty(text)),
        lambda paragraphs: _build_sketch(paragraphs, lit(row_cells)),
    )
    written = transform(
        cells,
        lambda cell: concat_ws(":", *(F.hex(cell[part]) for part in _CELL_FIELDS)),
    )
    return docs.withColumn(name, array_join(written, ","))


def with_changes(
    versions: DataFrame, old: str, new: str, name: str, row_cells: int = CELLS_PER_ROW
) -> DataFrame:
    """Add what differs between two text columns, as recovered from the difference of their sketches.

    When peeling gets stuck, both texts are sketched again with twice the cells, so differences of
    any size are recovered. The result is the struct of `fingerprint_changes`. Nulls, long texts and
    empty tables are treated as in `with_fingerprint`.
    """

    def compare(both: Column) -> Column:
        def attempt(last: Column, n_cells: Column) -> Column:
            sketches = (_build_sketch(both[side], n_cells) for side in (0, 1))
            return when(last["is_complete"], last).otherwise(
                let(array(*sketches), _diff_sketches)
            )

        sizes = lit([row_cells << doublings for doublings in range(MAX_DOUBLINGS + 1)])
        return aggregate(
            sizes.try_cast("array<int>"), lit(None).cast(_CHANGES_SCHEMA), attempt
        )

    return versions.withColumn(
        name,
        let(
            array(*(_hash_paragraphs(text_or_empty(text)) for text in (old, new))),
            compare,
        ),
    )


def diff_fingerprints(old: Column, new: Column) -> Column:
    """What differs between two stored fingerprints of one size, without their texts. A struct of:

    - `is_complete`: whether peeling emptied the difference; if not, the lists are only a part
    - `removed` and `added`: the sorted digests, `xxhash64(paragraph)`, that only one version has
    - `n_revised`: how many distinct openings occur on both of those lists; or closings, if they are more
    - `likeness`: the share of all their distinct paragraphs that both have whole; 1 if there are none
    - `n_cells`: the size of the sketches
    """

    def read(fingerprint: Column) -> Column:
        def number(digits: Column) -> Column:
            return conv(digits, 16, -10).cast("long")

        cells = transform(split(fingerprint, ","), lambda cell: split(cell, ":"))
        return transform(
            cells,
            lambda parts: _make_cell(
                *(number(parts[at]) for at in range(len(_CELL_FIELDS)))
            ),
        )

    return let(array(read(old), read(new)), _diff_sketches)


def _make_cell(*parts: Column) -> Column:
    return struct(*(value.alias(name) for name, value in zip(_CELL_FIELDS, parts)))


def _make_empty_cell() -> Column:
    return _make_cell(*[lit(0).cast("long")] * len(_CELL_FIELDS))


def _xor_cells(a: Column, b: Column, n: Column) -> Column:
    return _make_cell(n, *(a[part].bitwiseXOR(b[part]) for part in _CELL_FIELDS[1:]))


def _subtract_sketches(cells: Column, others: Column) -> Column:
    return zip_with(cells, others, lambda a, b: _xor_cells(a, b, a["n"] - b["n"]))


def _hash_paragraphs(text: Column) -> Column:
    """Each distinct paragraph as a cell that holds it alone. The high half of `ends` stands for its opening."""

    def alone(paragraph: Column) -> Column:
        opening, closing = (
            xxhash64(end(paragraph, lit(AFFIX_CHARS))) for end in (left, right)
        )
        ends = shiftleft(opening, 32).bitwiseOR(shiftrightunsigned(closing, 32))
        digest = xxhash64(paragraph)
        return _make_cell(lit(1).cast("long"), digest, xxhash64(digest), ends)

    return transform(array_distinct(non_blank_lines(text)), alone)


def _build_sketch(items: Column, row_cells: Column) -> Column:
    """Add up single-digest cells into a sketch, in one sort rather than one pass over the items per cell.

    Every visit of an item to a cell is a number with the cell in its high half and the item in its
    low. One visit without an item per cell marks where that cell's visits begin.
    """

    def visit(cell: Column, item: Column | int) -> Column:
        return shiftleft(cell.cast("long"), 32) + item

    def item_of(visit: Column) -> Column:
        return visit.bitwiseAND(0x7FFFFFFF).cast("int")

    def visits_to(row: int) -> Column:
        def cell_of(item: Column) -> Column:
            return row * row_cells + pmod(
                xxhash64(item["digest"], row_cells + row), row_cells
            )

        return transform(items, lambda item, at: visit(cell_of(item), at + 1))

    def add_up(visits: Column) -> Column:
        def add(total: Column, at: Column) -> Column:
            item = element_at(items, item_of(visits[at]))
            return _xor_cells(total, item, total["n"] + item["n"])

        def total(mark: Column, next_mark: Column) -> Column:
            summed = aggregate(
                sequence(mark + 1, next_mark - 1), _make_empty_cell(), add
            )
            return when(next_mark > mark + 1, summed).otherwise(_make_empty_cell())

        def totals(marks: Column) -> Column:
            return zip_with(
                *(F.slice(marks, first, N_SKETCH_ROWS * row_cells) for first in (1, 2)),
                total,
            )

        return let(
            F.filter(
                sequence(lit(0), size(visits) - 1), lambda at: item_of(visits[at]) == 0
            ),
            totals,
        )

    marks = transform(
        sequence(lit(0), N_SKETCH_ROWS * row_cells), lambda cell: visit(cell, 0)
    )
    return let(sort_array(concat(marks, *map(visits_to, range(N_SKETCH_ROWS)))), add_up)


def _peel_sketch(difference: Column) -> Column:
    """Take out all single digests at once, round after round. A struct of the `cells` left and the items `found`."""

    def is_single(cell: Column) -> Column:
        return (F.abs(cell["n"]) == 1) & (xxhash64(cell["digest"]) == cell["checksum"])

    def state(cells: Column, found: Column) -> Column:
        single = let(sort_array(F.filter(cells, is_single)), _deduplicate_cells)
        return struct(
            cells.alias("cells"), found.alias("found"), single.alias("single")
        )

    def peel(last: Column, _: Column) -> Column:
        row_cells = (size(last["cells"]) / N_SKETCH_ROWS).cast("int")
        rest = _subtract_sketches(
            last["cells"],
            let(row_cells, lambda n_cells: _build_sketch(last["single"], n_cells)),
        )
        peeled = let(
            rest, lambda cells: state(cells, concat(last["found"], last["single"]))
        )
        return when(size(last["single"]) > 0, peeled).otherwise(last)

    start = let(difference, lambda cells: state(cells, array().cast(_CELLS_SCHEMA)))
    return aggregate(sequence(lit(1), lit(PEELING_ROUNDS)), start, peel)


def _deduplicate_cells(cells: Column) -> Column:
    """Sorted cells without repeats. On structs, `array_distinct` takes quadratic time."""
    return F.filter(
        cells, lambda cell, at: ~cell["digest"].eqNullSafe(get(cells, at - 1)["digest"])
    )


def _count_revised(removed: Column, added: Column) -> Column:
    def n_shared(half: Callable[[Column], Column]) -> Column:
        return size(
            array_intersect(
                *(transform(items["ends"], half) for items in (removed, added))
            )
        )

    return greatest(
        n_shared(lambda ends: shiftright(ends, 32)),
        n_shared(lambda ends: shiftleft(ends, 32)),
    )


def _classify_peeled_items(peeled: Column) -> Column:
    return struct(
        forall(
            peeled["cells"], lambda cell: (cell["n"] == 0) & (cell["checksum"] == 0)
        ).alias("is_complete"),
        F.filter(peeled["found"], lambda item: item["n"] == 1).alias("removed"),
        F.filter(peeled["found"], lambda item: item["n"] == -1).alias("added"),
    )


def _diff_sketches(sketches: Column) -> Column:
    def report(found: Column) -> Column:
        n_old = (
            aggregate(sketches[0]["n"], lit(0.0), lambda total, n: total + n)
            / N_SKETCH_ROWS
        )
        n_shared = n_old - size(found["removed"])
        n_all = n_old + size(found["added"])
        return struct(
            found["is_complete"].alias("is_complete"),
            *(
                sort_array(found[side]["digest"]).alias(side)
                for side in ("removed", "added")
            ),
            _count_revised(found["removed"], found["added"]).alias("n_revised"),
            when(
                found["is_complete"], coalesce(try_divide(n_shared, n_all), lit(1.0))
            ).alias("likeness"),
            size(sketches[0]).alias("n_cells"),
        )

    return let(
        let(
            _peel_sketch(_subtract_sketches(sketches[0], sketches[1])),
            _classify_peeled_items,
        ),
        report,
    )
