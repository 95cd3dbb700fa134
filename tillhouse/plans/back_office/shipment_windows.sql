WITH planned AS (
    SELECT *,
           TRY_CAST(regexp_extract(meta ->> 'handling_days', '^[+-]?[0-9]+$') AS INTEGER) AS handling,
           TRY_CAST(regexp_extract(meta ->> 'transit_days', '^[+-]?[0-9]+$') AS INTEGER) AS transit
    FROM ({{priced_checkouts}})
)
SELECT order_id, meta ->> 'courier' AS courier, meta ->> 'tracking_number' AS tracking_number,
       order_date + to_hours(24 * CASE WHEN handling BETWEEN 0 AND 365 THEN handling END) AS shipped_at,
       shipped_at + to_hours(24 * CASE WHEN transit BETWEEN 0 AND 365 THEN transit END) AS delivered_at,
       CAST(timezone('UTC', shipped_at) AS DATE) + 1 AS estimated_delivery_start,
       CAST(timezone('UTC', shipped_at) AS DATE) + 4 AS estimated_delivery_end
FROM planned
