WITH failed AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at) + INTERVAL 10 MINUTE AS opens
    FROM provider_responses
    WHERE error IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY fetched_at) AS incident FROM failed
)
SELECT ticker, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure, count(*) AS failures,
       max(attempt) >= 3 AS retries_exhausted
FROM numbered
GROUP BY ticker, incident
