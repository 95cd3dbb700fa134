WITH parcels AS (SELECT shipping_option, unnest(shipments, recursive := true) FROM shop_orders), timed AS (
    SELECT *, CAST(timezone('UTC', delivered_at) AS DATE) AS day,
           if(delivered_at >= shipped_at, (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600e6, NULL) AS hours
    FROM parcels WHERE shipped_at IS NOT NULL
)
SELECT courier, shipping_option, count(*) AS n_shipped, count(hours) AS n_delivered,
       count(hours) FILTER (day < estimated_delivery_start) AS n_early,
       count(hours) FILTER (day > estimated_delivery_end) AS n_late,
       avg(hours) AS mean_transit_hours, median(hours) AS median_transit_hours
FROM timed
GROUP BY ALL
