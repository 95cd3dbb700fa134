"""Queries that run the operators on full tables with production settings and return compact reports.

Reports that can be expressed in plain SQL have an equivalent .sql file of the same name.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    struct,
)

from tillhouse.llm.byte_bpe import encode_byte_pairs
from tillhouse.llm.corpus import read_table, get_tokenizer_path
from tillhouse.llm.fingerprints import with_changes, with_fingerprint
from tillhouse.llm.jaccard_join import cluster_near_duplicates
from tillhouse.llm.licenses import distinct_labels, scan_licenses
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.packing import assemble_sequences, pack_best_fit, tokenize_and_split
from tillhouse.llm.pieces import encode_pieces
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from tillhouse.llm.toxicity_model import ToxicityModel
from tillhouse.llm.url_templates import classify_urls

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def build_version_report(versions: DataFrame) -> DataFrame:
    """Fingerprint `text` and `edited` per `doc_id`, and report the similarity of `text` to `edited` and `next_text`."""
    compared = (
        with_fingerprint(versions)
        .transform(with_fingerprint, "edited", "edited_fingerprint")
        .transform(with_changes, "text", "edited", "to_edited")
        .transform(with_changes, "text", "next_text", "to_next")
    )
    return compared.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        col("to_edited.likeness").alias("near_edited"),
        col("to_next.likeness").alias("near_next"),
        size("to_edited.removed").alias("n_paragraphs_removed"),
        size("to_edited.added").alias("n_paragraphs_added"),
        col("to_edited.n_revised").alias("n_paragraphs_revised"),
        col("to_edited.n_cells").alias("n_cells_needed"),
    )


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out to evaluate the toxicity model."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_toxicity_model_with_holdout(
    spark: SparkSession, sf_dir: str
) -> ToxicityModel:
    """Train a toxicity model, excluding the held-out labels."""
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, sf_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label (1 if toxic)."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return score_toxicity(
        docs, train_toxicity_model_with_holdout(spark, sf_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's subword token count, hashes of its token ids and decoded text, and bytes spanned."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (array_max("ends") - array_min("starts")).cast("long").alias("n_spanned_bytes"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in its document and in a 4,096-token sequence, with a checksum of its token ids."""
    return pack_best_fit(_token_pieces_with_checksum(docs).drop("ids"))


def assemble_planned_sequences(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the training sequences for a plan from `build_packing_plan`, in the format of `assemble_sequences`."""
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("name")
    token_ids = (
        _token_pieces_with_checksum(docs)
        .select(join_key, "ids")
        .dropDuplicates(["name"])
    )
    return assemble_sequences(plan.select("*", join_key).join(token_ids, "name"))


def _token_pieces_with_checksum(docs: DataFrame) -> DataFrame:
    return tokenize_and_split(docs, get_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"))


def url_report(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Classify each `page_id` by the longest matching rule, falling back to the path template learnt from `is_bad`."""
    return classify_urls(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's distinct five-word shingle count and its cluster at a Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate runs of one or more lines, keeping the first occurrence, and count the lines removed per document."""
    deduplicated = remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report where each document mentions the four most common licences, and the labels of all licences found."""
    base_matches = F.filter("matches", lambda match: match["is_base"])
    return scan_licenses(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_substring_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a hash of the remainder."""
    return remove_repeated_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding self-matches."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, hashes of its ids and decoded bytes, and characters spanned."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_byte_pairs(
        docs, get_tokenizer_path(BYTE_RANKS), packed=True, round_trip=True
    ).select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        expr("bigint(coalesce(try_element_at(ends, -1) - get(starts, 0), 0))").alias(
            "n_spanned_chars"
        ),
    )
