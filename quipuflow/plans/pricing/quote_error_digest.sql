-- uses: quote_outcomes
WITH days AS (
    SELECT *, requested_at::DATE AS request_day, count(*) OVER (PARTITION BY requested_at::DATE) AS day_requests
    FROM quote_outcomes
)
SELECT request_day, error, count(*) AS failures, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(*) / max(day_requests) AS day_share, count(*) OVER (PARTITION BY error) AS days_seen
FROM days WHERE error IS NOT NULL GROUP BY request_day, error
