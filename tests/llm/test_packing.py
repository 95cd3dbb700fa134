from collections import Counter, defaultdict
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.llm.packing import (
    assemble_sequences,
    assign_best_fit_bins,
    pack_best_fit,
    tokenize_and_split,
)
from tillhouse.llm.queries import PACKING_TOKENIZER
from tillhouse.llm.word_tokens import WordEncoder

ALPHABET = (
    sorted({*"".join(filter(None, EDGE_CASE_TEXTS)), *map(chr, range(256))})
    + [" "] * 60
)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    encoder = WordEncoder(tokenizer_json)
    assert encoder.is_wordwise == (request.param == PACKING_TOKENIZER)
    return encoder, Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS[1:])
        | st.text(st.sampled_from(ALPHABET))
        | st.text(),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=200)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert assign_best_fit_bins([7, 6, 5, 3, 4, 4], 10) == (
        [0, 1, 2, 0, 1, 2],
        [0, 0, 0, 7, 6, 5],
    )


def check_sequence_lengths(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def items(spark, lengths):
    return spark.createDataFrame([(length,) for length in lengths], "length long")


def test_later_rounds_merge_underfilled_bins_across_groups(spark):
    rng = Random(1)
    lengths = [rng.randint(1, 30) for _ in range(600)]
    rows = pack_best_fit(
        items(spark, lengths), 1000, group_items=12, fan_in=4
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert len(check_sequence_lengths(rows, 1000)) <= 1.5 * ceil(sum(lengths) / 1000)


@pytest.mark.parametrize(
    "lengths", [[60] * 150 + [35] * 150, [51] * 300 + [49] * 200 + [7] * 9]
)
def test_no_two_sequences_can_be_merged_within_capacity(spark, lengths):
    sequence_lengths = check_sequence_lengths(
        pack_best_fit(items(spark, lengths), 100, group_items=8, fan_in=8).collect(),
        100,
    )
    assert (
        sum(sequence_lengths) == sum(lengths)
        and sum(sorted(sequence_lengths)[:2]) > 100
    )


def test_padding_overhead_is_under_one_percent_for_mixed_lengths(spark):
    rng = Random(2)
    lengths = [min(4096, int(rng.lognormvariate(6.5, 1))) for _ in range(20_000)]
    assert (
        len(
            check_sequence_lengths(pack_best_fit(items(spark, lengths)).collect(), 4096)
        )
        <= 1.01 * sum(lengths) / 4096
    )


def test_large_items_get_separate_bins_and_invalid_lengths_stay_unassigned(spark):
    items_df = with_conflicting_columns(
        items(spark, [6] * 200 + [0, None, -1, 11]), "offset"
    )
    packed_df = pack_best_fit(items_df, 10, group_items=16, fan_in=4)
    rows = packed_df.collect()
    assert Counter(row.length for row in rows if row.sequence_id is None) == {
        None: 1,
        -1: 1,
        11: 1,
    }
    assert (
        check_sequence_lengths([row for row in rows if row.sequence_id is not None], 10)
        == [6] * 200
    )
    assert preserves_conflicting_columns(packed_df)
    assert (
        assemble_sequences(
            packed_df.selectExpr("*", "1L AS doc_id", "X'00' AS ids")
        ).count()
        == 200
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    path = get_tokenizer_path(PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, generate_text(1, 20_000)),
    ]
    rows += [(60 + n_words, "a " * n_words) for n_words in (62, 63, 64, 127)]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, pos // 64, pos, tuple(ids[pos : pos + 64]))
            for pos in range(0, len(ids), 64)
        )

    packed_df = pack_best_fit(
        tokenize_and_split(with_conflicting_columns(documents(spark, rows)), path, 64),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length].tolist()),
        )
        for row in packed_df.collect()
    )


def test_empty_input(spark):
    assert (
        pack_best_fit(
            tokenize_and_split(
                documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER)
            )
        ).collect()
        == []
    )
