WITH {replies}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS hour_start, count(*) AS requests,
       count(*) FILTER (verdict = 'no_response') AS no_response, count(*) FILTER (verdict = 'http_error') AS http_errors,
       count(*) FILTER (verdict = 'bad_body') AS bad_bodies, count(*) FILTER (digest <> '') AS with_digest,
       count(*) FILTER (verdict = 'ok' AND coalesce(digest, '') = '') AS without_digest
FROM replies GROUP BY ALL
