"""Compare the three deduplication reports with their reference SQL queries."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_results_equal
from tillhouse.llm.queries import (
    documents_without_repeated_lines,
    near_duplicate_report,
    repeated_substring_report,
)
from tillhouse.statements import load_statement

# Maps each report to a SQL predicate that selects the documents in which it detected duplication.
FINDING_FILTERS = {
    documents_without_repeated_lines: "n_removed_lines > 0",
    near_duplicate_report: "component_id != doc_id",
    repeated_substring_report: "n_removed > 0",
}


@pytest.fixture(scope="module")
def corpus(samples) -> pa.Table:
    """Return the sample documents plus two copies of each synthetic edge-case document."""
    sample = pq.read_table(samples / "sf0.01" / "documents.parquet")
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb\n\nc",
        "\nx\na\n \nb\nc\n\ny\n",
        "z\nz\nz\nz",
        "é" * 101,
        generate_text(0, 60),
    ]
    edge_case_rows = [{"doc_id": -i, "text": text} for i, text in enumerate(texts, 1)]
    return pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_case_rows * 2, sample.schema)]
    )


@pytest.fixture(scope="module")
def results(spark, corpus, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(corpus, corpus_dir / "documents.parquet")

    def run_report(report):
        return report(spark.newSession(), str(corpus_dir)).toArrow()

    with ThreadPoolExecutor(len(FINDING_FILTERS)) as pool:
        return {report: pool.submit(run_report, report) for report in FINDING_FILTERS}


@pytest.mark.parametrize("report", FINDING_FILTERS)
def test_report_matches_reference_sql(corpus, results, report):
    with duckdb.connect() as conn:
        expected = (
            conn.register("documents", corpus)
            .sql(load_statement(report.__name__))
            .to_arrow_table()
        )
        assert (
            0
            < len(conn.from_arrow(expected).filter(FINDING_FILTERS[report]))
            < len(corpus)
        )
    assert_results_equal(results[report].result(), expected)
