"""Lossless CSV dumps.

Files have a header row and escape quotes by doubling them. An empty field is null and `""` is an empty
string. Values may contain newlines, so files are not splittable: write large tables as multiple files.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schema import Table

ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write_dump(df: DataFrame, path: str) -> None:
    """Write a DataFrame with a flat schema to a new directory as CSV."""
    df.write.options(
        **_CSV_OPTIONS,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(str(path))


def read_dump(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a dump with the table's schema. Invalid rows get a reason in `refusal` and their CSV text in `record`.

    The read fails if a file's header does not match the table's columns.
    """
    # Spark reads any value equal to `nullValue` as null, even if quoted, so use a sentinel that matches no real data.
    records = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        nullValue=uuid4().hex,
        columnNameOfCorruptRecord="record",
    ).csv(str(path), f"{table.ddl}, record string")
    missing_required = " OR ".join(
        f"{field.name} IS NULL" for field in table.fields if field.required
    )
    return records.selectExpr(
        *table.columns,
        f"CASE WHEN record IS NOT NULL THEN 'malformed' WHEN {missing_required} THEN 'missing_value' END AS refusal",
        f"coalesce(record, if({missing_required}, to_csv(struct({', '.join(table.columns)})), NULL)) AS record",
    )
