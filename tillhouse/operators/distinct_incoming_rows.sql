-- Every incoming row once, with `body` null unless it is a JSON object.
SELECT *,
       CASE WHEN json_valid(row_json)
            THEN CASE WHEN json_type(row_json) = 'OBJECT' THEN CAST(row_json AS JSON) END END AS body
FROM (SELECT DISTINCT * FROM incoming_rows)
