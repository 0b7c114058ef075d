WITH objects AS (
    SELECT json_line AS doc FROM export_lines WHERE CASE WHEN json_valid(json_line) THEN json_type(json_line) = 'OBJECT' END
),
found AS (
    SELECT field_name, json_type(doc, '/' || field_name) AS kind
    FROM (SELECT doc, unnest(json_keys(doc)) AS field_name FROM objects)
    UNION ALL SELECT unnest({published_fields}), NULL
)
SELECT field_name, list_contains({published_fields}, field_name) AS is_expected,
       count(*) FILTER (kind = 'VARCHAR') AS string_lines,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_lines,
       count(*) FILTER (kind = 'NULL') AS null_lines,
       count(*) FILTER (kind IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS other_lines,
       (SELECT count(*) FROM objects) - count(kind) AS absent_lines
FROM found GROUP BY field_name
