-- digests(text, digest): the MD4 (RFC 1320) of every texts.text, one step of the algorithm at a time.
md4_padded AS (
    SELECT text, strlen(text) AS size,
           hex(encode(text)) || '80' || repeat('00', (119 - strlen(text) % 64) % 64) AS bytes
    FROM (SELECT DISTINCT text FROM texts WHERE text IS NOT NULL)
),
md4_messages AS (
    SELECT text,
           [('0x' || regexp_replace(substr(bytes, i + 1, 8), '(..)(..)(..)(..)', '\4\3\2\1'))::BIGINT
            FOR i IN range(0, length(bytes), 8)] || [size * 8, 0] AS words
    FROM md4_padded
),
md4_steps(text, words, step, state, before_block) AS (
    SELECT text, words, 0, initial, initial
    FROM (SELECT *, [1732584193, 4023233417, 2562383102, 271733878]::BIGINT[] AS initial FROM md4_messages)
    UNION ALL
    SELECT text, words, step + 1,
           CASE WHEN step % 48 = 47 THEN after_block ELSE stepped END,
           CASE WHEN step % 48 = 47 THEN after_block ELSE before_block END
    FROM (
        SELECT *, [(stepped[i] + before_block[i]) % 4294967296 FOR i IN [1, 2, 3, 4]] AS after_block
        FROM (
            SELECT *, [state[4], ((mixed::UBIGINT << bits) | (mixed::UBIGINT >> (32 - bits)))::BIGINT % 4294967296,
                       state[2], state[3]] AS stepped
            FROM (
                SELECT *,
                       [3, 7, 11, 19, 3, 5, 9, 13, 3, 9, 11, 15][step % 48 // 16 * 4 + step % 4 + 1]::UBIGINT AS bits,
                       (state[1] + CASE step % 48 // 16
                           WHEN 0 THEN ((state[2] & state[3]) | (~state[2] & state[4]))
                               + words[step // 48 * 16 + step % 16 + 1]
                           WHEN 1 THEN ((state[2] & state[3]) | (state[2] & state[4]) | (state[3] & state[4]))
                               + words[step // 48 * 16 + step % 4 * 4 + step % 16 // 4 + 1] + 1518500249
                           ELSE xor(xor(state[2], state[3]), state[4]) + 1859775393
                               + words[step // 48 * 16 + 1
                                       + [0, 8, 4, 12, 2, 10, 6, 14, 1, 9, 5, 13, 3, 11, 7, 15][step % 16 + 1]]
                       END) % 4294967296 AS mixed
                FROM md4_steps
                WHERE step < 3 * len(words)
            )
        )
    )
),
digests AS MATERIALIZED (
    SELECT text, array_to_string(
        [regexp_replace(printf('%08x', word), '(..)(..)(..)(..)', '\4\3\2\1') FOR word IN state], '') AS digest
    FROM md4_steps
    WHERE step = 3 * len(words)
)
