"""Streaming jobs for the event log.

Each `build_*_job` function accepts any stream with the event log schema and returns an unstarted job.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from tillhouse.functions.json_text import is_object
from tillhouse.functions.utc import utc_date
from tillhouse.operators import events, graph
from tillhouse.operators.ordered import top_per_group
from tillhouse.operators.relational import union_all
from tillhouse.operators.rules import rule_violation_sql
from tillhouse.sources.keyed import MAX_RANGE_PARTITIONS, Layout
from tillhouse.sources.schema import EVENTS
from tillhouse.sources.scratch import materialize, materialize_with_aggregate
from tillhouse.sources.shop import Source, open_shop, stream_table
from tillhouse.sources.store import Commit, open_store
from tillhouse.streaming.runner import StreamJob, build_aggregate_job
from tillhouse.streaming.seen_ids import deduplicate_batch, find_duplicate_ids
from tillhouse.streaming.tables import (
    DeduplicatedAppendOnlyTable,
    MergedTable,
    UpsertTable,
)

_VIEW_LISTS_SCHEMA = "user_id bigint, views array<struct<created_at: timestamp, event_id: bigint, sku: string>>"
_VIEW_SPANS_SCHEMA = """user_id bigint, product_id bigint,
                 first_id bigint, first_at timestamp, last_id bigint, last_at timestamp"""
_DAILY_VIEWS_SCHEMA = "view_date date, product_id bigint, n_views bigint"
_TRENDING_SCHEMA = "view_date date, position int, product_id bigint, n_views bigint"


def build_event_log_job(
    events_df: DataFrame,
    target: str | None,
    checkpoint: str | None = None,
    take_over: bool = False,
) -> StreamJob:
    """Build the job for `event_log_stream_ingest`.

    The state store keeps every ID, with no watermark, so deduplication normally needs no lookup in the stored log.
    The log is checked only for IDs at or below the maximum ID that another writer stored in the target.
    """
    store = open_store(events_df.sparkSession, target)
    metadata_sql = "coalesce(metadata_json, '{}')"
    events_table = DeduplicatedAppendOnlyTable(
        store, EVENTS.name, EVENTS.ddl, EVENTS.key
    )
    quarantine = DeduplicatedAppendOnlyTable(
        store, f"quarantine/{EVENTS.name}", f"{EVENTS.ddl}, refusal string", EVENTS.key
    )
    reject_reason = when(
        expr(rule_violation_sql(EVENTS, "allowed_values")), "bad_event_type"
    ).when(~is_object(metadata_sql), "bad_metadata")

    def append_batch(batch_df: DataFrame, commit: Commit) -> None:
        staged_df, min_id = materialize_with_aggregate(
            batch_df, "events", "min(event_id)", store.spark
        )
        duplicates_df = materialize(
            staged_df.where("is_new IS NOT NULL").select("repeated_id", "is_new"),
            "repeats",
        )
        incoming_df = staged_df.where("is_new IS NULL").drop(*duplicates_df.columns)
        valid_df = (
            incoming_df.where("refusal IS NULL")
            .drop("refusal")
            .withColumn("metadata_json", expr(metadata_sql))
        )
        events_table.add(
            commit, deduplicate_batch(valid_df, EVENTS.key, duplicates_df), min_id
        )
        quarantine.add(
            commit,
            deduplicate_batch(
                incoming_df.where("refusal IS NOT NULL"), EVENTS.key, duplicates_df
            ),
            min_id,
        )

    stream_df = union_all(
        [
            events_df.select(*EVENTS.columns, reject_reason.alias("refusal")),
            find_duplicate_ids(events_df, EVENTS.key),
        ]
    )
    read_result = partial(store.read_or_empty, EVENTS.name, EVENTS.ddl)
    return StreamJob(
        "ingest",
        stream_df,
        store,
        append_batch,
        read_result,
        checkpoint,
        take_over,
        n_scans=2,
    )


def event_log_stream_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    take_over: bool = False,
) -> DataFrame:
    """Append incoming events to the stored log by UTC day, exactly once despite duplicate or late delivery.

    Events with an unknown type, or whose metadata is not a JSON object, are quarantined. If the
    checkpoint is lost, pass a new one and set `take_over`: the source is replayed, and events already
    in the log or the quarantine are not duplicated. The source does not need to retain its old files.
    """
    return build_event_log_job(
        stream_table(spark, source, EVENTS.name), target, checkpoint, take_over
    ).run(every)


def build_user_presence_job(
    events_df: DataFrame, target: str | None, checkpoint: str | None = None
) -> StreamJob:
    """Build the job for `stream_user_presence`."""
    store = open_store(events_df.sparkSession, target)
    return build_aggregate_job(
        "user_presence",
        events.latest_user_activity(events_df),
        ["user_id"],
        store,
        checkpoint,
    )


def stream_user_presence(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's latest activity, session and device. Late events never overwrite newer ones."""
    return build_user_presence_job(
        stream_table(spark, source, EVENTS.name), target, checkpoint
    ).run(every)


def build_viewed_edges_job(
    events_df: DataFrame,
    source: Source,
    target: str | None,
    checkpoint: str | None = None,
) -> StreamJob:
    """Build the job for `stream_viewed_edges`, reading users and the catalogue from `source`.

    There are nearly as many edges as views, too many to keep in the state store or look up per batch.
    Instead, each edge stores its first and last event IDs, so edges can be merged in any order.
    """
    store = open_store(events_df.sparkSession, target)
    edges = MergedTable(
        store, "viewed_edges", _VIEW_SPANS_SCHEMA, graph.merge_view_spans
    )

    def merge_batch(batch_df: DataFrame, commit: Commit) -> None:
        shop = open_shop(store.spark, source)
        product_edges_df = graph.of_product_edges(shop.variants, shop.products)
        edges.add(
            commit,
            graph.merge_view_spans(
                graph.single_view_spans(batch_df, shop.users, product_edges_df)
            ),
        )

    views_df = events_df.where("event_type = 'view'").drop("metadata_json")
    return StreamJob(
        edges.name,
        views_df,
        store,
        merge_batch,
        lambda: graph.spans_to_edges(edges.read()),
        checkpoint,
    )


def stream_viewed_edges(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the graph's VIEWED edges, using the same rules as the batch build."""
    return build_viewed_edges_job(
        stream_table(spark, source, EVENTS.name), source, target, checkpoint
    ).run(every)


def build_recent_views_job(
    events_df: DataFrame, target: str | None, checkpoint: str | None = None, n: int = 5
) -> StreamJob:
    """Build the job for `stream_recent_views`.

    The latest `n` views overall can be found by merging the latest `n` of each batch, in any order.
    Each batch therefore appends its own per-user lists without looking up the stored ones.
    """

    def collect_latest_views(views_df: DataFrame) -> DataFrame:
        views_desc = expr(
            "sort_array(collect_list(struct(created_at, event_id, sku)), false) AS views"
        )
        return events.latest_views(views_df, n).groupBy("user_id").agg(views_desc)

    def merge_view_lists(view_lists_df: DataFrame) -> DataFrame:
        return collect_latest_views(
            view_lists_df.selectExpr("user_id", "inline(views)")
        )

    def append_batch(batch_df: DataFrame, commit: Commit) -> None:
        views_table.add(commit, collect_latest_views(batch_df))

    def read_result() -> DataFrame:
        return views_table.read().selectExpr(
            "user_id", "views.sku AS skus", "views[0].created_at AS last_viewed_at"
        )

    store = open_store(events_df.sparkSession, target)
    views_table = MergedTable(
        store, "latest_views", _VIEW_LISTS_SCHEMA, merge_view_lists
    )
    return StreamJob(
        views_table.name,
        events.filter_sku_views(events_df),
        store,
        append_batch,
        read_result,
        checkpoint,
    )


def stream_recent_views(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    n: int = 5,
) -> DataFrame:
    """Maintain the SKUs of each user's `n` most recent views."""
    return build_recent_views_job(
        stream_table(spark, source, EVENTS.name), target, checkpoint, n
    ).run(every)


def stream_trending_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checkpoint: str | None = None,
    every: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Maintain each day's top `k` products by deduplicated views. Late views count towards their event date."""
    store = open_store(spark, target)
    daily_layout = Layout("unix_date(view_date)", MAX_RANGE_PARTITIONS, width=1)
    daily_table = UpsertTable(
        store,
        "daily_views",
        _DAILY_VIEWS_SCHEMA,
        ["view_date", "product_id"],
        daily_layout,
    )
    trending_table = UpsertTable(
        store, "trending_products", _TRENDING_SCHEMA, ["view_date", "position"]
    )

    def update_rankings(batch_df: DataFrame, commit: Commit) -> None:
        sku_counts_df = materialize(
            batch_df.groupBy("view_date", "sku").agg(expr("count(*) AS n_views")),
            "views",
        )
        updates_df = sku_counts_df.join(
            open_shop(spark, source).sku_products, "sku"
        ).withColumn("has_changed", lit(True))
        existing_df = daily_table.read(
            among=sku_counts_df.select("view_date").distinct()
        )
        totals_df = (
            updates_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*daily_table.keys)
            .agg(
                expr("sum(n_views) AS n_views"),
                expr("bool_or(has_changed) AS has_changed"),
            )
        )
        daily_table.upsert(commit, totals_df.where("has_changed").drop("has_changed"))
        top_products_df = top_per_group(
            totals_df.drop("has_changed"), ["view_date"], "n_views DESC, product_id", k
        )
        trending_table.upsert(commit, top_products_df)

    views_df = (
        stream_table(spark, source, EVENTS.name)
        .where("event_type = 'view' AND created_at IS NOT NULL AND sku IS NOT NULL")
        .select("event_id", "sku", utc_date("created_at").alias("view_date"))
        .dropDuplicates(["event_id"])
    )
    return StreamJob(
        "trending_products",
        views_df,
        store,
        update_rankings,
        trending_table.read,
        checkpoint,
    ).run(every)
