"""Train a toxicity classifier on a bounded sample of labelled texts and use it to score a full corpus."""

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, struct, xxhash64

from tillhouse.llm.arrays import release_memory
from tillhouse.llm.corpus import (
    sample_by_key,
    map_in_arrow,
    unpack_row,
    text_or_empty,
    with_computed_columns,
)
from tillhouse.llm.toxicity_model import ToxicityModel, train
from tillhouse.operators.ordered import first_per_group
from tillhouse.sources.scratch import materialize

THRESHOLD = 0.7
# Scoring uses about 20x the batch size in memory, and larger batches are no faster.
SCORING_BATCH_BYTES = 1 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 2000,
    max_clean: int = 6000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train a classifier on the documents whose `doc_id` appears in `labels`, where `toxic` is 1 or 0.

    The model is a bidirectional GRU over word and character inputs with attention pooling; see
    `toxicity_model`. Text is the only input. Training runs in a single task on a deterministic sample
    of at most `max_toxic` toxic and `max_clean` clean texts, untruncated and up to `max_bytes` in total.

    Labels that are null, or have no id or matching document, are ignored. Identical texts are deduplicated
    and treated as toxic if any copy is labelled toxic. Without toxic examples, the model never predicts toxic.
    """
    labelled = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    labelled = (
        labelled.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    labelled = materialize(labelled, "toxicity-labels")
    toxic = labelled.where("toxic")
    clean = labelled.where("NOT toxic")
    sampled_labels = sample_by_key(toxic, "doc_id", max_toxic).union(
        sample_by_key(clean, "doc_id", max_clean)
    )
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = (
        first_per_group(texts, ["doc_id"], "text")
        .repartition(1)
        .sortWithinPartitions(xxhash64("text"))
    )
    return pickle.loads(
        map_in_arrow(sample, partial(_train_model, max_bytes), "model binary")
        .collect()[0]
        .model
    )


def _train_model(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on the distinct texts, taken in input order and skipping any that exceed the remaining byte budget."""
    labels_by_text: dict[str, bool] = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["text"] in labels_by_text:
            labels_by_text[row["text"]] |= row["toxic"]
        elif (n_bytes := len(row["text"].encode())) <= max_bytes:
            labels_by_text[row["text"]], max_bytes = row["toxic"], max_bytes - n_bytes
    texts = pa.array(list(labels_by_text), pa.string())
    is_toxic = np.array(list(labels_by_text.values()), bool)
    labels_by_text.clear()
    release_memory()
    yield pa.record_batch({"model": [pickle.dumps(train(texts, is_toxic))]})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the `score` (0 to 1) and `first_word` of each text's highest-scoring window.

    Overlapping windows cover every word, so a toxic passage anywhere in a long text affects the score.
    Rows are scored independently, with no shuffle, and ties go to the first window. Null texts and texts
    without words score 0. Empty input produces empty output. Other columns are preserved, but existing
    `score` and `first_word` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(column) for column in broadcast_model.value.score(texts)]

    texts = make_valid_utf8(text_or_empty())
    return with_computed_columns(
        docs, texts, score_batch, "score double, first_word long", SCORING_BATCH_BYTES
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that `score_toxicity` scores below `threshold`, with their columns unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return unpack_row(scored.where(col("score") < threshold))
