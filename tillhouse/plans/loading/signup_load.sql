WITH signups AS (
    SELECT row_id, body, body ->> 'email' AS email,
           coalesce(json_type(body, '$.address') = 'OBJECT', false) AS has_address
    FROM ({{distinct_incoming_rows}})
    WHERE target_table = 'shop_users' AND (body ->> 'user_id') IS NULL AND (body ->> 'password_hash') IS NOT NULL
), accepted AS (
    SELECT * FROM signups
    WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM shop_users)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY email)
)
SELECT (SELECT coalesce(max(user_id), 0) FROM shop_users) + row_number() OVER (ORDER BY row_id) AS user_id, row_id,
       CASE WHEN has_address THEN row_number() OVER (PARTITION BY has_address ORDER BY row_id) END AS address_id,
       email, body ->> 'first_name' AS first_name, body ->> 'last_name' AS last_name,
       body ->> '$.address.city' AS city, body ->> '$.address.zip' AS zip,
       TIMESTAMPTZ '2025-10-01 00:00:00+00' AS created_at
FROM accepted
