-- Every spec document, with `attributes` null unless they are a JSON object.
SELECT *,
       CASE WHEN json_valid(attributes_json)
            THEN CASE WHEN json_type(attributes_json) = 'OBJECT' THEN CAST(attributes_json AS JSON) END
       END AS attributes
FROM product_specs
