"""Turn raw documents into packed training sequences: `spark-submit corpus_pipeline.py SOURCE TARGET`.

Each stage takes the previous stage's output and the source table directory. Its result is written
to shared storage and read back, so losing an executor recomputes at most part of one stage. Every
stage except the last preserves its input columns. See each stage's operator for how it handles
nulls, duplicate rows, long texts and empty tables.
"""

from argparse import ArgumentParser
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from tillhouse.llm.corpus import is_filled, read_table, unpack_row
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.queries import (
    build_packing_plan,
    assemble_planned_sequences,
    train_toxicity_model_with_holdout,
)
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import build_session
from tillhouse.sources.store import Store, open_store

SEQUENCES = "sequences"


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model_with_holdout(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become blank."""
    return _apply_text_edits(
        remove_repeated_lines(_pack_documents(docs)), col("n_removed_lines") > 0
    )


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes, and drop documents that become blank."""
    return _apply_text_edits(
        remove_repeated_substrings(_pack_documents(docs)), size("spans") > 0
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("jaccard_join", jaccard_join),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, storing each result in `target` under the stage name.

    An interrupted run skips its completed stages when restarted with the same target and source
    files. After a completed run, every stage is recomputed. Without a target, results last only
    for the lifetime of the application.
    """
    docs = read_table(spark, sf_dir, "documents")
    store = open_store(spark, target)
    version = _version(spark, sf_dir)
    *intermediate_labels, _ = (f"{name}.{version}" for name, _ in STAGES)
    completed_labels = set(
        takewhile(lambda label: label in intermediate_labels, reversed(store.labels()))
    )
    for name, stage in STAGES:
        if f"{name}.{version}" not in completed_labels:
            with store.commit(f"{name}.{version}") as commit:
                stage(spark, docs, sf_dir).write.parquet(commit.new_path(name))
        docs = store.read(name)
    return docs


def prepare_sequences(spark: SparkSession, sf_dir: str, target: str) -> DataFrame:
    """Run the pipeline, assemble token ids according to the packing plan, and write the `sequences` table."""
    plan_df = run(spark, sf_dir, target)
    store = Store(spark, target)
    cleaned_table, _ = STAGES[-2]
    return store.replace(
        SEQUENCES, assemble_planned_sequences(store.read(cleaned_table), plan_df)
    )


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and print each stage's output row count."""
    parser = ArgumentParser(description="Filter, deduplicate and pack a text corpus.")
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "target", help="the folder for the result of every stage, and for the sequences"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    prepare_sequences(spark, args.source, args.target)
    for name in [*dict(STAGES), SEQUENCES]:
        print(f"{name}: {Store(spark, args.target).read(name).count()} rows")


def _version(spark: SparkSession, sf_dir: str) -> str:
    """Return a hash of the source files' paths, sizes and modification times."""
    metadata_dfs = [
        read_table(spark, sf_dir, name).select("_metadata.*")
        for name in ("documents", "labels")
    ]
    hash_expr = "xxhash64(file_path, file_size, file_modification_time)"
    return (
        metadata_dfs[0]
        .union(metadata_dfs[1])
        .selectExpr(f"hex(coalesce(bit_xor(DISTINCT {hash_expr}), 0))")
        .first()[0]
    )


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the other columns in a `row` struct to avoid name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _apply_text_edits(edited_df: DataFrame, is_changed: Column) -> DataFrame:
    """Unpack edited `_pack_documents` rows, update `n_chars`, and drop documents that the edits left blank."""
    updates = {"text": col("text")}
    if "n_chars" in edited_df.select("row.*").columns:
        updates["n_chars"] = when(is_changed, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_row(edited_df.where(~is_changed | is_filled(col("text"))), **updates)


if __name__ == "__main__":
    main()
