WITH RECURSIVE uses AS (SELECT DISTINCT user_id, device_id FROM shop_sessions),
links AS MATERIALIZED (SELECT DISTINCT a.user_id AS src, b.user_id AS dst FROM uses a JOIN uses b USING (device_id)),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = user_id WHERE origin < dst
), grouped AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_size, count(DISTINCT device_id) AS n_devices
    FROM grouped JOIN uses USING (user_id) GROUP BY ALL
)
SELECT user_id, group_id, group_size, n_devices FROM grouped JOIN sizes USING (group_id)
