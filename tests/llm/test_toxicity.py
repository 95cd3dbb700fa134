from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows
from tillhouse.llm.corpus import read_table
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.recurrent import backward, forward, initial_weights
from tillhouse.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tillhouse.llm.toxicity_model import GRAM_BYTES, STRIDE_WORDS, WINDOW_WORDS, Windows


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(np.float64)
        for name, values in initial_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 5, 3))
    is_word = np.arange(6)[:, None] <= np.arange(5)
    d_logits = rng.random(5)
    gradients, d_inputs = backward(
        weights, inputs, forward(weights, inputs, is_word), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        base_logits = forward(weights, inputs, is_word).logits
        perturbation = rng.normal(size=values.shape) * 1e-7
        values += perturbation
        delta = (forward(weights, inputs, is_word).logits - base_logits) @ d_logits
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


@pytest.mark.parametrize("n_words", [1, 31, 32, 33, 56, 57, 63, 64, 65, 112, 113, 500])
def test_windows_cover_every_word(n_words):
    word_indices = Windows(
        pa.array([" ".join(f"w{i}" for i in range(n_words))])
    ).words_of(slice(None))
    assert set(word_indices[word_indices >= 0]) == set(range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on synthetic texts, where each toxic text contains a placeholder insult starting with "zorg"."""
    rng = Random(0)
    insults = [
        f"zorg{rng.choice(['a', 'er', 'ish', 'ly'])}" if doc_id % 4 == 0 else ""
        for doc_id in range(400)
    ]
    texts = [
        f"{generate_text(n, n % 50, 300)} {insult} {generate_text(n + 999, n % 70, 300)}"
        for n, insult in enumerate(insults)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    return fit_toxicity(
        documents(spark, [*texts, (5, None)]), make_df(labels, "doc_id long, toxic int")
    )


def test_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(1, 100_000, 300)
    rows = [
        *EDGE_CASE_TEXTS,
        (50, long_text),
        (51, f"{long_text} ZORGER!"),
        *[(None, f"{generate_text(2, 40, 300)} zorga")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    scored_df = score_toxicity(docs, model)
    result = collect_rows(scored_df, "doc_id", "score", "first_word")
    assert len(result) == len(rows) and preserves_conflicting_columns(scored_df)
    assert [score for _, score, _ in result[:4]] == [0.0] * 4
    assert [doc_id for doc_id, score, _ in result if not 0 <= score < THRESHOLD] == [
        51,
        None,
        None,
    ]
    assert result[-3][2] > 100_000 - WINDOW_WORDS
    assert collect_rows(drop_toxic(docs, model)) == collect_rows(docs)[:-3]


def reference_embedding(model, word):
    padded = f" {word} ".encode()
    ngrams = [
        int.from_bytes(padded[pos:][:GRAM_BYTES], "little")
        for pos in range(max(len(padded) - GRAM_BYTES, 0) + 1)
    ]
    word_embedding = model.words.of(Windows(pa.array([word])).word_keys)[0]
    return np.append(
        word_embedding, model.grams.of(np.array(ngrams, np.uint64)).sum(axis=0)
    )


def reference_score(model, words):
    """Score one window with an unbatched forward pass, one word and one direction at a time."""
    weights = model.weights
    inputs = [reference_embedding(model, word) for word in words]
    inputs += [0 * inputs[0]] * (WINDOW_WORDS - len(words))

    def iter_hidden_states(direction, embeddings):
        state = np.zeros(weights["state"].shape[-1])
        for embedding in embeddings:
            input_proj = np.split(
                weights["input"][direction] @ embedding
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            state_proj = np.split(weights["state"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-2 * (input_proj[gate] + state_proj[gate])))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * state_proj[2]
            )
            yield state

    outputs = np.hstack(
        [
            list(iter_hidden_states(0, inputs)),
            list(iter_hidden_states(1, inputs[::-1]))[::-1],
        ]
    )[: len(words)]
    attention = np.exp(
        [weights["attention"] @ np.tanh(weights["key"] @ output) for output in outputs]
    )
    return 1 / (
        1
        + np.exp(
            -attention @ outputs @ weights["output"] / attention.sum()
            - weights["bias"][0]
        )
    )


def test_scores_match_per_window_reference(model):
    texts = [
        f"{generate_text(n, n, 300)} {insult} {generate_text(n, n // 3, 300)}"
        for n in (1, 40, 150)
        for insult in ("a", "zorgs")
    ]
    for text, score, first_word in zip(texts, *model.score(pa.array(texts))):
        words = text.split()
        starts = range(
            0, max(len(words) - WINDOW_WORDS + STRIDE_WORDS, 1), STRIDE_WORDS
        )
        expected = {
            start: reference_score(model, words[start:][:WINDOW_WORDS])
            for start in starts
        }
        assert [max(expected.values()), expected[first_word]] == pytest.approx(
            [score, score], abs=1e-4
        )


def test_ties_resolve_to_first_window(model):
    assert model.score(pa.array(["zorga " * (WINDOW_WORDS + 15 * STRIDE_WORDS)]))[
        1
    ].tolist() == [0]


def test_empty_labels_and_empty_input(spark):
    untrained_model = fit_toxicity(
        documents(spark, EDGE_CASE_TEXTS), make_df([], "doc_id long, toxic int")
    )
    assert drop_toxic(
        documents(spark, EDGE_CASE_TEXTS), untrained_model
    ).count() == len(EDGE_CASE_TEXTS)
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_held_out_accuracy(spark, large_shop):
    scored_df = toxicity_scores(spark, large_shop).join(
        read_table(spark, large_shop, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        collect_rows(scored_df.where("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
