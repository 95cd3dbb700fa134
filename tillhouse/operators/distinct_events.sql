-- Every event once, with `meta` null unless its metadata is a JSON object.
SELECT *,
       CASE WHEN json_valid(metadata_json)
            THEN CASE WHEN json_type(metadata_json) = 'OBJECT' THEN CAST(metadata_json AS JSON) END END AS meta
FROM (SELECT DISTINCT * FROM event_log)
