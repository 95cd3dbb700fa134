"""Toxicity classifier over sliding windows of word and character n-gram embeddings, trained on document labels."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    Words,
    truncate_grams,
    grams,
    lengths_to_offsets,
    concat_ranges,
)
from tillhouse.llm.recurrent import (
    Adam,
    DualAveraging,
    Weights,
    backward,
    forward,
    initial_weights,
)

WINDOW_WORDS = 64
STRIDE_WORDS = 48
GRAM_BYTES = 5
N_HIDDEN = 12
N_DIMENSIONS = 2

BATCH_TEXTS = 16
MIN_BATCHES = 48
MIN_STEPS = 400
N_EPOCHS = 3
NETWORK_LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.5
# Sparsity threshold: an embedding stays zero until its gradients are as consistent as this many same-label texts.
MIN_BATCH_SUPPORT = 1.2
MAX_GRADIENT = 0.015
# Odds multiplier for the toxic class, chosen so that a score of 0.7 corresponds to even odds.
TOXIC_WEIGHT = 7 / 3

_NEGLIGIBLE_GRADIENT = 1e-4
_WINDOWS_PER_PASS = 384
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class Windows:
    """Sliding windows that cover every word in a batch of texts. N-grams are extracted once per distinct word."""

    def __init__(self, texts: pa.Array):
        words = Words.of(pc.utf8_lower(texts), _WORD_BYTES)
        codes, self.word_keys = pd.factorize(words.hashes())
        self._codes = codes.astype(np.int32)
        self._word_offsets = words.offsets

        # A word's character n-grams include its leading and trailing spaces.
        occurrences = np.empty(len(self.word_keys), np.int64)
        occurrences[codes] = np.arange(len(codes))
        lengths = words.lengths[occurrences] + 2
        self.n_grams = np.maximum(lengths - GRAM_BYTES + 1, 1)
        self.gram_starts = lengths_to_offsets(self.n_grams)[:-1]
        char_grams = grams(words.data)[
            concat_ranges(words.starts[occurrences] - 1, self.n_grams)
        ]
        char_grams, self.gram_keys = pd.factorize(
            truncate_grams(
                char_grams, np.minimum(lengths, GRAM_BYTES).repeat(self.n_grams)
            )
        )
        self.gram_codes = char_grams.astype(np.int32)

        n_words = np.diff(words.offsets)
        n_windows = (n_words > 0) - np.minimum(
            WINDOW_WORDS - n_words, 0
        ) // STRIDE_WORDS
        self.offsets = lengths_to_offsets(n_windows)
        self._firsts = words.offsets[:-1].repeat(
            n_windows
        ) + STRIDE_WORDS * concat_ranges(0, n_windows)
        self._ends = words.offsets[1:].repeat(n_windows)

    def words_of(self, window_ids: np.ndarray | slice) -> np.ndarray:
        """Return the word code at each time step of the given windows, padded with -1 past the end of a text."""
        positions = self._firsts[window_ids] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            positions < self._ends[window_ids],
            self._codes.take(positions, mode="clip"),
            -1,
        )


@dataclass(frozen=True)
class Embedding:
    """Embedding table for words or n-grams. The last row is a zero vector for out-of-vocabulary keys."""

    keys: pd.Index
    vectors: np.ndarray

    @classmethod
    def untrained(cls, keys: list[np.ndarray]) -> "Embedding":
        vocabulary = pd.Index(
            pd.unique(np.concatenate([np.empty(0, np.uint64), *keys]))
        )
        return cls(
            vocabulary, np.zeros((len(vocabulary) + 1, N_DIMENSIONS), np.float32)
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.vectors[self.keys.get_indexer(keys)]

    def pruned(self) -> "Embedding":
        """Return a copy without the keys whose vector is zero. This drops nearly all keys."""
        is_nonzero = self.vectors[:-1].any(axis=1)
        return Embedding(
            self.keys[is_nonzero], self.vectors[np.append(is_nonzero, True)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Recurrent classifier that scores a text by max pooling over its windows."""

    words: Embedding
    grams: Embedding
    weights: Weights

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score in [0, 1] and the word offset of its highest-scoring window.

        Ties go to the earliest window. Both values are 0 for a text with no words.
        """
        windows = Windows(texts)
        logits = self._logits(windows, self.inputs(windows))
        scores = np.zeros(len(texts))
        top_windows = np.zeros(len(texts), np.int64)
        has_words = np.diff(windows.offsets) > 0
        top_windows[has_words] = [
            logits[start:end].argmax()
            for start, end in pairwise(windows.offsets)
            if end > start
        ]
        scores[has_words] = _logistic(
            logits[(windows.offsets[:-1] + top_windows)[has_words]].astype(np.float64)
        )
        return scores, top_windows * STRIDE_WORDS

    def inputs(self, windows: Windows) -> np.ndarray:
        """Concatenate each distinct word's embedding with its summed n-gram embeddings. Append a zero padding row."""
        gram_vectors = self.grams.of(windows.gram_keys).T.take(
            windows.gram_codes, axis=1
        )
        parts = (
            self.words.of(windows.word_keys),
            np.add.reduceat(gram_vectors, windows.gram_starts, axis=1).T,
        )
        return np.pad(np.hstack(parts), [(0, 1), (0, 0)])

    def gradients(
        self, windows: Windows, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Compute cross-entropy gradients for the weights and the batch's distinct word and n-gram embeddings.

        A text's error comes from its highest-scoring window but is distributed over all windows by a softmax.
        An untrained network cannot locate the toxic window, which would otherwise never receive a gradient.
        The error is scaled by the square root of the effective window count so it does not vanish on long texts.
        """
        inputs = self.inputs(windows)
        d_logits = self._logits(windows, inputs)
        for logits, label in zip(np.split(d_logits, windows.offsets[1:-1]), labels):
            if len(logits):
                exp_logits = np.exp(logits - logits.max())
                logits[:] = (
                    exp_logits
                    / np.sqrt(exp_logits.sum())
                    * (_logistic(logits.max()) - label)
                )

        weight_grads = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        word_grads = np.zeros_like(inputs)
        active_windows = np.flatnonzero(np.abs(d_logits) > _NEGLIGIBLE_GRADIENT)
        for start in range(0, len(active_windows), _WINDOWS_PER_PASS):
            chunk = active_windows[start : start + _WINDOWS_PER_PASS]
            words = windows.words_of(chunk)
            steps = inputs.take(words, axis=0)
            d_weights, d_steps = backward(
                self.weights,
                steps,
                forward(self.weights, steps, words >= 0),
                d_logits[chunk],
            )
            for name, gradient in d_weights.items():
                weight_grads[name] += gradient
            for totals, gradient in zip(word_grads.T, d_steps[words >= 0].T):
                totals += np.bincount(words[words >= 0], gradient, len(totals))
        occurrence_grads = word_grads[:-1, N_DIMENSIONS:].repeat(
            windows.n_grams, axis=0
        )
        gram_grads = np.column_stack(
            [
                np.bincount(windows.gram_codes, gradient)
                for gradient in occurrence_grads.T
            ]
        )
        return weight_grads, word_grads[:-1, :N_DIMENSIONS], gram_grads

    def _logits(self, windows: Windows, inputs: np.ndarray) -> np.ndarray:
        logits = np.empty(windows.offsets[-1], np.float32)
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            chunk = slice(start, start + _WINDOWS_PER_PASS)
            words = windows.words_of(chunk)
            logits[chunk] = forward(
                self.weights, inputs.take(words, axis=0), words >= 0
            ).logits
        return logits


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit a model on shuffled texts and their boolean labels using only backpropagation.

    Words and n-grams far outnumber texts, so unconstrained embeddings would overfit. They are kept
    sparse, and each batch is evaluated with its own contribution to them left out. The first epoch
    only accumulates gradients, so that words learned early do not mask the others.
    """
    n_batches = min(len(texts), max(MIN_BATCHES, len(texts) // BATCH_TEXTS))
    text_indices = [
        np.argsort(labels, kind="stable")[offset::n_batches]
        for offset in range(n_batches)
    ]
    batches = [Windows(texts.take(indices)) for indices in text_indices]
    model = ToxicityModel(
        Embedding.untrained([batch.word_keys for batch in batches]),
        Embedding.untrained([batch.gram_keys for batch in batches]),
        initial_weights(2 * N_DIMENSIONS, N_HIDDEN, np.random.default_rng(seed)),
    )
    network_optimizer = Adam(model.weights)
    word_optimizer = DualAveraging(
        model.words.vectors, EMBEDDING_LEARNING_RATE, MIN_BATCH_SUPPORT, MAX_GRADIENT
    )
    gram_optimizer = DualAveraging(
        model.grams.vectors, EMBEDDING_LEARNING_RATE, MIN_BATCH_SUPPORT, MAX_GRADIENT
    )
    n_steps = max(MIN_STEPS, N_EPOCHS * n_batches) if n_batches else 0
    for step in range(n_steps):
        batch = step % n_batches
        word_rows = model.words.keys.get_indexer(batches[batch].word_keys)
        gram_rows = model.grams.keys.get_indexer(batches[batch].gram_keys)
        if step >= n_batches:
            word_optimizer.leave_out(batch, word_rows)
            gram_optimizer.leave_out(batch, gram_rows)
        weight_grads, word_grads, gram_grads = model.gradients(
            batches[batch], labels[text_indices[batch]]
        )
        if step >= n_batches:
            network_optimizer.step(
                weight_grads, NETWORK_LEARNING_RATE * (1 - step / n_steps)
            )
        word_optimizer.put_back(batch, word_rows, word_grads)
        gram_optimizer.put_back(batch, gram_rows, gram_grads)
    model.weights["bias"] += np.log(TOXIC_WEIGHT)
    word_optimizer.set_rows(slice(None))
    gram_optimizer.set_rows(slice(None))
    return ToxicityModel(model.words.pruned(), model.grams.pruned(), model.weights)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
