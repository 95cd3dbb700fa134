"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_rows

# Texts that tend to break tokenizers and offset arithmetic.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  Leading,   doubled and trailing spaces  ",
    "tabs\tand\r\nline\x0bends\x0c\x1c\x85  　here",
    "nul\x00byte \x01 control ﻿ ​ �",
    "Ünïcödé ÉTÉ Straße İstanbul ΟΔΟΣ ǅ ſ K",
    "é ạ̈ ́alone 각 ｶﾞ ﬁ ½ ㍿ ¨ ＦＵＬＬ",
    "漢字とかな、한국어 😀👩‍👩‍👧 𝔘 \U0010ffff",
    "▁ literal▁▁marks ▁",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> </w>",
    "it's we'RE 12345 3.14 a.b,c!? ...word... .,;:",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "source",
    "spans",
    "id",
    "line",
    "item",
    "digest",
    "node",
    "data",
    "size",
    "odd.name",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 100_000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(n_words))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, or from texts with ids assigned from 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def preserves_conflicting_columns(df: DataFrame, *replaced_columns: str) -> bool:
    preserved_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in replaced_columns
    ]
    return set(collect_rows(df.select(*preserved_columns))) == {
        ("mine",) * len(preserved_columns)
    }
