WITH hours AS (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS hour_start, count(*) AS requests,
           count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed_requests
    FROM digest_replies GROUP BY ALL
),
down AS (
    SELECT *, (SELECT max(hour_start) FROM hours AS up
               WHERE up.hour_start < hours.hour_start AND 2 * up.failed_requests <= up.requests) AS last_up
    FROM hours WHERE 2 * failed_requests > requests
)
SELECT min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       sum(requests)::BIGINT AS requests, sum(failed_requests)::BIGINT AS failed_requests
FROM down GROUP BY last_up
