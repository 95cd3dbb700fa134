SELECT * EXCLUDE (sent_at) FROM ({{checked_variant_rows}})
