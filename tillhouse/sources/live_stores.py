"""Sync tables to the graph, document and cache stores with batched writes from the executors.

Every command either sets an item to its final value or deletes it, so task retries and full reruns
are idempotent. The caller supplies the clients; this module imports no client libraries.
"""

import json
import sys
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain, islice
from typing import Any

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.graph import EDGE_ENDPOINTS, VERTEX_KEYS
from tillhouse.sources.schema import SPECS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# TTL for staging keys, so that partial lists left by failed tasks expire.
STAGING_TTL_SECONDS = 86400
# Number of rows that one list page counts as when sizing a batch.
ROWS_PER_PAGE = 50

ClientFactory = Callable[[], Any]
BatchWriter = Callable[[Any, list[dict]], None]
# Takes (client, partition_id, n_partitions) and yields the keys in that partition of a store.
PartitionScanner = Callable[[Any, int, int], Iterator[dict]]


def get_key_columns(name: str) -> list[str]:
    """Return the key columns of a vertex label, edge type or the spec collection. For edges, the target key is first."""
    if name in EDGE_ENDPOINTS:
        source, target, edge_key = EDGE_ENDPOINTS[name]
        return [VERTEX_KEYS[target], VERTEX_KEYS[source], *filter(None, [edge_key])]
    return ["sku", "doc_id"] if name == SPECS.name else [VERTEX_KEYS[name]]


@dataclass(frozen=True)
class LiveStores:
    """Client factories for connecting to Neo4j, MongoDB (with a default database) and Redis from the executors.

    Each method uses at most `connections` concurrent clients. Write methods return the number of
    rows and batches sent.
    """

    graph: ClientFactory
    documents: ClientFactory
    cache: ClientFactory
    connections: int = 8
    batch_rows: int = 5000

    def prepare(self) -> None:
        """Create a uniqueness constraint on each vertex label's key, which also indexes it for MERGE."""
        with closing(self.graph()) as graph:
            for label, key in VERTEX_KEYS.items():
                graph.execute_query(
                    f"CREATE CONSTRAINT IF NOT EXISTS FOR (v:{label}) REQUIRE v.{key} IS UNIQUE"
                )

    def put(self, name: str, df: DataFrame) -> tuple[int, int]:
        """Upsert vertices, edges or documents."""
        if name == SPECS.name:
            return self._send_in_order(
                name, df, self.documents, make_document_upserter(name)
            )
        return self._send_in_order(
            name, df, self.graph, _make_graph_writer(_build_merge_cypher(name))
        )

    def remove(self, name: str, keys: DataFrame) -> tuple[int, int]:
        """Delete vertices (including their edges), edges or documents by key, if they exist."""
        if name == SPECS.name:
            return self._send_in_order(
                name, keys, self.documents, make_document_deleter(name)
            )
        return self._send_in_order(
            name, keys, self.graph, _make_graph_writer(_build_delete_cypher(name))
        )

    def held(self, spark: SparkSession, name: str, key_schema: StructType) -> DataFrame:
        """Return the keys of all items stored under `name`. The store is scanned lazily, when the result is evaluated."""
        client_factory = self.documents if name == SPECS.name else self.graph
        scan = (
            _make_document_scanner(name)
            if name == SPECS.name
            else _make_graph_scanner(name)
        )
        n_partitions = self.connections
        batch_size = self.batch_rows
        arrow_schema = to_arrow_schema(key_schema)

        def read_partitions(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(client_factory()) as client:
                for partition_id in chain.from_iterable(
                    record_batch["id"].to_pylist() for record_batch in record_batches
                ):
                    keys = scan(client, partition_id, n_partitions)
                    while batch := list(islice(keys, batch_size)):
                        yield pa.RecordBatch.from_pylist(batch, arrow_schema)

        return spark.range(n_partitions, numPartitions=n_partitions).mapInArrow(
            read_partitions, key_schema
        )

    def put_lists(self, pages: DataFrame) -> tuple[int, int]:
        """Replace the Redis list at each `key` with the `values` of its pages, ordered by the zero-based `page`."""
        is_last = expr("lead(page) OVER (PARTITION BY key ORDER BY page) IS NULL")
        partitioned_pages = pages.repartition(self.connections, "key").withColumn(
            "is_last", is_last
        )
        pages_per_batch = max(self.batch_rows // ROWS_PER_PAGE, 1)
        return send_batches(
            partitioned_pages.sortWithinPartitions("key", "page"),
            self.cache,
            replace_lists,
            pages_per_batch,
        )

    def _send_in_order(
        self,
        name: str,
        df: DataFrame,
        client_factory: ClientFactory,
        write_batch: BatchWriter,
    ) -> tuple[int, int]:
        """Send rows in key order to reduce contention on hot vertices and keep lock ordering consistent across writers."""
        key_cols = get_key_columns(name)
        sorted_df = df.repartitionByRange(
            self.connections, *key_cols
        ).sortWithinPartitions(*key_cols)
        return send_batches(sorted_df, client_factory, write_batch, self.batch_rows)


def send_batches(
    df: DataFrame,
    client_factory: ClientFactory,
    write_batch: BatchWriter,
    batch_size: int,
) -> tuple[int, int]:
    """Send rows in order using one client per partition, and return the number of rows and batches sent."""

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            record_batch.to_pylist() for record_batch in record_batches
        )
        with closing(client_factory()) as client:
            while batch := list(islice(rows, batch_size)):
                write_batch(client, batch)
                yield pa.record_batch({"n_rows": [len(batch)]})

    return tuple(
        df.mapInArrow(send_partition, "n_rows bigint")
        .selectExpr("nvl(sum(n_rows), 0)", "count(*)")
        .first()
    )


def _build_edge_patterns(edge_type: str) -> tuple[str, str, str]:
    """Build the Cypher patterns for a row's source vertex, edge and target vertex."""
    source, target, edge_key = EDGE_ENDPOINTS[edge_type]
    source_pattern, target_pattern = (
        f"{label} {_build_key_pattern(VERTEX_KEYS[label])}"
        for label in (source, target)
    )
    return (
        f"(a:{source_pattern})",
        f"[edge:{edge_type} {_build_key_pattern(edge_key) if edge_key else ''}]",
        f"(b:{target_pattern})",
    )


def _build_key_pattern(key: str) -> str:
    return f"{{{key}: row.{key}}}"


def _build_merge_cypher(name: str) -> str:
    if name in VERTEX_KEYS:
        return f"MERGE (vertex:{name} {_build_key_pattern(VERTEX_KEYS[name])}) SET vertex = row"
    source, edge, target = _build_edge_patterns(name)
    return f"MATCH {source}, {target} MERGE (a)-{edge}->(b) SET edge = row"


def _build_delete_cypher(name: str) -> str:
    if name in VERTEX_KEYS:
        return f"MATCH (vertex:{name} {_build_key_pattern(VERTEX_KEYS[name])}) DETACH DELETE vertex"
    source, edge, target = _build_edge_patterns(name)
    return f"MATCH {source}-{edge}->{target} DELETE edge"


def _make_graph_writer(row_cypher: str) -> BatchWriter:
    return lambda graph, batch: graph.execute_query(
        f"UNWIND $batch AS row {row_cypher}", batch=batch
    )


def _make_graph_scanner(name: str) -> PartitionScanner:
    is_vertex = name in VERTEX_KEYS
    pattern, aliases = (
        (f"(item:{name})", ["item"])
        if is_vertex
        else (f"(a)-[item:{name}]->(b)", ["b", "a", "item"])
    )
    projection = ", ".join(
        f"{alias}.{key} AS {key}" for alias, key in zip(aliases, get_key_columns(name))
    )
    query = f"MATCH {pattern} WHERE id(item) % $n_slices = $number RETURN {projection}"

    def scan(graph: Any, partition_id: int, n_partitions: int) -> Iterator[dict]:
        with closing(graph.session()) as session:
            yield from map(
                dict, session.run(query, number=partition_id, n_slices=n_partitions)
            )

    return scan


def make_document_upserter(collection: str) -> BatchWriter:
    """Return a batch writer that upserts each row's JSON `document` by `sku` and `doc_id`."""

    def upsert_batch(client: Any, batch: list[dict]) -> None:
        updates = [
            {
                "q": _build_document_filter(row),
                "u": json.loads(row["document"]),
                "upsert": True,
            }
            for row in batch
        ]
        _raise_on_write_errors(
            client.get_default_database().command(
                "update", collection, updates=updates, ordered=False
            )
        )

    return upsert_batch


def make_document_deleter(collection: str) -> BatchWriter:
    """Return a batch writer that deletes all documents matching each row's `sku` and `doc_id`."""

    def delete_batch(client: Any, batch: list[dict]) -> None:
        deletes = [{"q": _build_document_filter(row), "limit": 0} for row in batch]
        _raise_on_write_errors(
            client.get_default_database().command(
                "delete", collection, deletes=deletes, ordered=False
            )
        )

    return delete_batch


def _build_document_filter(row: dict) -> dict:
    return {"sku": row["sku"], "doc_id": row.get("doc_id")}


def _raise_on_write_errors(response: dict) -> None:
    if errors := response.get("writeErrors") or response.get("writeConcernError"):
        raise RuntimeError(f"The document store refused writes: {errors}")


def _make_document_scanner(collection: str) -> PartitionScanner:
    def scan(client: Any, partition_id: int, n_partitions: int) -> Iterator[dict]:
        partition_filter = {
            "$expr": {
                "$eq": [
                    {"$abs": {"$mod": [{"$toHashedIndexKey": "$_id"}, n_partitions]}},
                    partition_id,
                ]
            }
        }
        yield from client.get_default_database().get_collection(collection).find(
            partition_filter, ["sku", "doc_id"]
        )

    return scan


def replace_lists(cache: Any, batch: list[dict]) -> None:
    """Push pages in order. Multi-page lists are built under a staging key and renamed, so readers never see a partial list."""
    transaction = cache.pipeline(transaction=True)
    for row in batch:
        if row["page"] == 0 and row["is_last"]:
            transaction.delete(row["key"])
            transaction.rpush(row["key"], *row["values"])
            continue
        staging_key = f"{row['key']}:staging:{TaskContext.get().taskAttemptId()}"
        if row["page"] == 0:
            transaction.delete(staging_key)
        transaction.rpush(staging_key, *row["values"])
        transaction.expire(staging_key, STAGING_TTL_SECONDS)
        if row["is_last"]:
            transaction.rename(staging_key, row["key"])
            transaction.persist(row["key"])
    transaction.execute()
