WITH stored AS ({{graph_customer_vertices}}), changes AS (
    SELECT TRY_CAST(regexp_extract(body ->> 'user_id', '^[+-]?[0-9]+$') AS BIGINT) AS user_id,
           body ->> 'first_name' AS first_name, body ->> 'last_name' AS last_name,
           body ->> '$.address.city' AS city, body ->> '$.address.state' AS state
    FROM ({{distinct_incoming_rows}})
    WHERE target_table = 'shop_users' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sent_at DESC NULLS LAST, row_id DESC) = 1
), changed AS (SELECT * FROM changes EXCEPT SELECT * FROM stored)
SELECT *, CASE WHEN user_id IN (SELECT user_id FROM stored) THEN 'updated' ELSE 'inserted' END AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (user_id)
