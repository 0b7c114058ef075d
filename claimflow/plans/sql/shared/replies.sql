replies AS (
    SELECT *, CASE WHEN verdict = 'ok' THEN CASE WHEN json_type(doc, '$.Digest') IS NULL THEN ''
                   WHEN json_type(doc, '$.Digest') = 'VARCHAR' THEN doc ->> 'Digest' END END AS digest
    FROM (
        SELECT *, CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error'
                       WHEN json_type(doc) = 'OBJECT' THEN 'ok' ELSE 'bad_body' END AS verdict
        FROM (SELECT *, CASE WHEN json_valid(reply_body) THEN reply_body END AS doc FROM digest_replies)
    )
)
