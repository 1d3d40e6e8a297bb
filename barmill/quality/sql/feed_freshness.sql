WITH waits AS (
    SELECT *, epoch_us(lead(fetch_time) OVER (PARTITION BY ticker ORDER BY fetch_time)) - epoch_us(fetch_time) AS wait
    FROM (SELECT DISTINCT ticker, fetch_time FROM ($valid_bronze) WHERE fetch_time IS NOT NULL)
)
SELECT ticker, count(*) AS fetches, min(fetch_time) AS first_fetch, max(fetch_time) AS last_fetch,
       median(wait) / 1e6 AS median_wait_s, max(wait) / 1e6 AS longest_wait_s,
       first(fetch_time ORDER BY wait DESC, fetch_time) FILTER (wait IS NOT NULL) AS longest_wait_from
FROM waits
GROUP BY ticker
