"""Batch tokenization that encodes each distinct word only once when the tokenizer allows it."""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.arrays import list_array

CACHE_MAX_BYTES = 24 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_PUNCTUATION = ".,;:!?"
# Latin-1 letters, which no Unicode normalization form composes any further.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = (
    "  The QUICK, brown fox's\t\n12 Étés!? Straße... (naïve)\r\nx-ray , 漢字 é ÀÞÿ. "
)


class TokenCache:
    """Token id cache capped at `max_bytes`. Entries are never evicted, since frequent strings tend to appear early."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._encode, self._max_bytes = encode, max_bytes
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, strings: pa.Array) -> pa.Array:
        indices = pc.index_in(strings, self._strings)
        misses = strings.filter(indices.is_null()).cast(pa.string())
        ids = pa.concat_arrays([self._ids, self._encode(misses)])
        miss_indices = pa.array(np.arange(len(self._ids), len(ids)), indices.type)
        if self._strings.nbytes + misses.nbytes + ids.nbytes <= self._max_bytes:
            self._strings, self._ids = pa.concat_arrays([self._strings, misses]), ids
        return ids.take(pc.replace_with_mask(indices, indices.is_null(), miss_indices))


class WordEncoder:
    """Wraps a `tokenizers` tokenizer to encode prose several times faster. Special tokens are not added.

    The fast path requires a tokenizer that lowercases, drops whitespace, marks word ends and splits letters
    from punctuation. Others fail an equivalence check on a probe text and fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._byte_alphabet = {
            code: byte_level.pre_tokenize_str(chr(code))[0][0]
            for code in range(0x21, 0x100)
        }
        self._words = TokenCache(self._plain, CACHE_MAX_BYTES)
        self._rests = TokenCache(
            lambda remainders: self._whole(remainders.to_pylist()), CACHE_MAX_BYTES // 8
        )

        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                id_
                for token, id_ in vocabulary.items()
                if word_suffix and token.endswith(word_suffix)
            ]
        ] = True
        self.is_wordwise = bool(word_suffix) and np.array_equal(
            self._by_words(pa.array([_PROBE_TEXT]))[0],
            self._whole([_PROBE_TEXT]).flatten(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets into them."""
        if self.is_wordwise:
            return self._by_words(texts)
        ids = self._whole(texts.to_pylist())
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def _whole(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ],
            _TOKEN_IDS_TYPE,
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split_texts = pc.ascii_split_whitespace(texts)
        chunks = split_texts.flatten().dictionary_encode()
        ids = self._chunks(chunks.dictionary).take(chunks.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[split_texts.offsets.to_numpy()],
        )

    def _chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each whitespace-free chunk as an optional leading plain word followed by the remainder."""
        stems = pc.utf8_rtrim(chunks, _PUNCTUATION)
        is_plain = pc.match_substring_regex(stems, _PLAIN_WORD_PATTERN)
        words = pc.utf8_lower(pc.if_else(is_plain, stems, None)).dictionary_encode()
        letters = "".join(
            chr(code) for code in self._byte_alphabet if chr(code) not in _PUNCTUATION
        )
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(chunks, letters), chunks
        ).dictionary_encode()

        parts = [
            self._words.encode(words.dictionary),
            self._whole([""]),
            self._rests.encode(remainders.dictionary),
        ]
        empty_index = len(words.dictionary)
        pairs = np.column_stack(
            [
                words.indices.fill_null(empty_index),
                remainders.indices.to_numpy() + empty_index + 1,
            ]
        )
        ids = pa.concat_arrays(parts).take(pairs.ravel())
        return list_array(ids.flatten(), ids.offsets.to_numpy()[::2])

    def _plain(self, words: pa.Array) -> pa.Array:
        """Encode lowercase words, which need no normalization or regex pre-tokenization."""
        offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        lines = pc.binary_join(list_array(words, offsets), " ").to_pylist()
        encoded = (
            self._merger.encode_batch_fast([line.translate(self._byte_alphabet)])[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return list_array(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))
