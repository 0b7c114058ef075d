-- published: every exported line with its status and its typed values.
documents_read AS (
    SELECT line_id, json_line,
           CASE WHEN json_valid(json_line) THEN CASE WHEN json_type(json_line) = 'OBJECT' THEN json_line END END AS doc
    FROM export_lines
),
fields_read AS (
    SELECT line_id, doc,
           CASE WHEN json_type(doc, '$.CONTRACT_SOURCE_SYSTEM') = 'VARCHAR' THEN doc ->> 'CONTRACT_SOURCE_SYSTEM' END
               AS contract_source_system,
           CASE WHEN json_type(doc, '$.CONTRACT_SOURCE_SYSTEM_ID') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> 'CONTRACT_SOURCE_SYSTEM_ID' AS BIGINT) END AS contract_source_system_id,
           CASE WHEN json_type(doc, '$.SOURCE_SYSTEM_ID') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> 'SOURCE_SYSTEM_ID' AS INTEGER) END AS source_system_id,
           CASE WHEN json_type(doc, '$.TRANSACTION_TYPE') = 'VARCHAR' THEN doc ->> 'TRANSACTION_TYPE' END AS transaction_type,
           CASE WHEN json_type(doc, '$.TRANSACTION_DIRECTION') = 'VARCHAR' THEN doc ->> 'TRANSACTION_DIRECTION' END
               AS transaction_direction,
           TRY_CAST(regexp_extract(doc, '"CONFORMED_VALUE"\s*:\s*(-?\d+(\.\d{1,5}0*)?)\s*[,}]', 1) AS DECIMAL(16, 5))
               AS conformed_value,
           CASE WHEN regexp_full_match(doc ->> 'BUSINESS_DATE', '\d{4}-\d\d?-\d\d?')
                THEN TRY_CAST(doc ->> 'BUSINESS_DATE' AS DATE) END AS business_date,
           CASE WHEN regexp_full_match(doc ->> 'CREATION_DATE', '[\d-]+T[\d:.]+(Z|[+-][\d:]+)')
                THEN TRY_CAST(doc ->> 'CREATION_DATE' AS TIMESTAMPTZ) END AS creation_date,
           CASE WHEN regexp_full_match(doc ->> 'SYSTEM_TIMESTAMP', '[\d-]+T[\d:.]+(Z|[+-][\d:]+)')
                THEN TRY_CAST(doc ->> 'SYSTEM_TIMESTAMP' AS TIMESTAMPTZ) END AS system_timestamp,
           CASE WHEN json_type(doc, '$.NSE_ID') = 'VARCHAR' THEN doc ->> 'NSE_ID' END AS nse_id
    FROM documents_read
),
lines_judged AS (
    SELECT line_id, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN len([name FOR name IN {published_fields} IF json_type(doc, '$.' || name) <> 'NULL'])
            > list_count([contract_source_system, contract_source_system_id::TEXT, source_system_id::TEXT, transaction_type,
                          transaction_direction, conformed_value::TEXT, business_date::TEXT, creation_date::TEXT,
                          system_timestamp::TEXT, nse_id]) THEN 'bad_value'
        WHEN coalesce(contract_source_system, '') = '' OR contract_source_system_id IS NULL OR coalesce(nse_id, '') = ''
            THEN 'no_key'
        ELSE 'ok' END AS status
    FROM fields_read
),
published AS (
    SELECT j.line_id, status, f.* EXCLUDE (line_id, doc)
    FROM lines_judged AS j LEFT JOIN fields_read AS f ON f.line_id = j.line_id AND status IN ('ok', 'no_key')
)
