from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.llm.queries import PACKING_TOKENIZER
from tillhouse.llm.word_tokens import TokenCache, WordEncoder


@pytest.mark.parametrize("max_bytes, n_encoded", [(0, 7), (40, 4), (1000, 3)])
def test_cache_size_does_not_affect_token_ids(max_bytes, n_encoded):
    cache_misses = []

    def encode_as_bytes(strings):
        cache_misses.extend(strings)
        return pa.array(
            [list(string.encode()) for string in strings.to_pylist()],
            pa.list_(pa.uint32()),
        )

    cache = TokenCache(encode_as_bytes, max_bytes)
    for strings in (["a", "b"], [], ["b", "cde", "a"], ["cde", "a"]):
        assert cache.encode(pa.array(strings, pa.string())).to_pylist() == [
            list(text.encode()) for text in strings
        ]
    assert len(cache_misses) == n_encoded


def test_previous_batches_do_not_affect_token_ids():
    tokenizer_json = Path(get_tokenizer_path(PACKING_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    encoder = WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.is_wordwise
    for texts in (
        EDGE_CASE_TEXTS[1:9],
        [""],
        EDGE_CASE_TEXTS[:0:-1],
        EDGE_CASE_TEXTS[1:],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
