"""Column expressions and DataFrame helpers shared by the corpus operators."""

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import BATCH_BYTES, split_batches, release_memory
from tillhouse.session import apply_scale_settings, add_package_to_worker_path
from tillhouse.sources.scratch import new_scratch_path, short_lived_scratch

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ArrowMapFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a directory."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def is_filled(line: Column) -> Column:
    """Check whether a line contains any character other than ASCII whitespace."""
    return line.rlike(r"\S")


def non_blank_lines(text: Column) -> Column:
    """Split text into an array of its non-blank lines."""
    return F.filter(split(text, "\n"), is_filled)


def digest(value: Column) -> Column:
    """Return the SHA-256 hash of a string, truncated to 128 bits."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Build a struct key that sorts documents by ID and matches only rows with the same ID and text.

    A null ID falls back to a hash of the text.
    """
    doc_id = coalesce(col("doc_id").cast("long"), xxhash64(text_or_empty()))
    return struct(doc_id.alias("id"), F.hash(text_or_empty()).alias("variant"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def elements(values: Column, start: Column, end: Column) -> Column:
    """Return the array elements in [`start`, `end`). Inside a lambda, `slice` would copy the whole array first."""
    return transform(
        when(end > start, sequence(start, end - 1)).otherwise(array()),
        lambda i: values[i],
    )


def compute_and_checkpoint(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `compute` to the shared checkpoint directory and clean up its intermediate data.

    Each step's shuffle files are deleted as soon as its table is written. The intermediate tables
    are deleted once the final result is written.
    """
    apply_scale_settings(spark)
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with short_lived_scratch(spark):
            result_df = compute()
            result_df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(result_df.schema).parquet(path)


def sample_by_key(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Sample up to `n_rows` rows deterministically by a unique key. Prefiltering reduces the input to the limit task."""
    stride = max(df.count() // (2 * n_rows), 1)
    return (
        df.where(pmod(F.hash(key), lit(stride)) == 0)
        .orderBy(xxhash64(key))
        .limit(n_rows)
    )


def map_in_arrow(
    df: DataFrame, func: ArrowMapFunction, schema: str | StructType
) -> DataFrame:
    """Run `mapInArrow` with a function that imports this package. On a cluster, ship the package with --py-files.

    Transferring a batch to Python keeps several copies of it off-heap. Unless the session already
    configures a batch size, batches are therefore capped at the amount a task processes at a time.
    """
    if df.sparkSession.conf.get(ARROW_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(ARROW_BYTES_SETTING, BATCH_BYTES * 7 // 8)
    add_package_to_worker_path(df.sparkSession)

    def map_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(map_and_release_memory, schema)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to `source` in batches of about `batch_bytes`."""
    packed_df = df.select(struct("*").alias("row"), source.alias("source"))
    added_schema = StructType.fromDDL(schema)
    names = added_schema.fieldNames()

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "source", batch_bytes):
            yield pa.record_batch(
                [batch["row"], *compute(batch["source"])], ["row", *names]
            )

    computed_df = map_in_arrow(
        packed_df, compute_batches, StructType([packed_df.schema["row"], *added_schema])
    )
    return unpack_row(computed_df, **{name: col(name) for name in names})


def unpack_row(df: DataFrame, **changes: Column) -> DataFrame:
    """Expand the `row` struct into top-level columns, adding or replacing those in `changes`.

    Operators pack the caller's columns into this struct to avoid name collisions with internal columns.
    """
    names = df.schema["row"].dataType.fieldNames()
    row_columns = [
        changes.get(name.lower(), col("row").getField(name)).alias(name)
        for name in names
    ]
    existing_names = {name.lower() for name in names}
    return df.select(
        *row_columns,
        *(
            value.alias(name)
            for name, value in changes.items()
            if name not in existing_names
        ),
    )


def merged_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) intervals into a sorted `spans` array per `key`."""
    window = Window.partitionBy("key").orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", col("start") > max_previous_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def join_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join each document, packed as `row`, to its `spans` from `merged_spans`, defaulting to an empty array.

    The spans grow with the corpus, so they are never broadcast and the query plan is the same at any scale.
    """
    packed_df = docs.select(struct("*").alias("row"), document_key().alias("key"))
    return packed_df.join(spans.hint("merge"), "key", "left").select(
        "row", coalesce("spans", array()).alias("spans")
    )


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of `func(start, end)` for each gap between 0 and `length` not covered by the sorted spans."""
    return zip_with(
        array_prepend(spans["end"], 0), array_append(spans["start"], length), func
    )
