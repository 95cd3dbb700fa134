SELECT 'event_log_stream_ingest' AS job_name, count(*) AS n_rows, count(created_at) AS control_total
FROM ({{event_log_stream_ingest}})
UNION ALL
SELECT 'stream_recent_views', count(*), CAST(coalesce(sum(len(skus)), 0) AS BIGINT) FROM ({{stream_recent_views}})
UNION ALL
SELECT 'stream_carts', count(*), CAST(coalesce(sum(list_sum(quantities)) FILTER (status = 'converted'), 0) AS BIGINT)
FROM ({{stream_carts}})
UNION ALL
SELECT 'stream_user_presence', count(*), count(device_id) FROM ({{stream_user_presence}})
UNION ALL
SELECT 'stream_viewed_edges', count(*), count(*) FILTER (first_ts != last_ts) FROM ({{stream_viewed_edges}})
