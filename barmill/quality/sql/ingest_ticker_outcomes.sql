WITH asked AS (
    SELECT run_date, ticker, count(*) AS calls, bool_or(error IS NULL) AS answered,
           last(error ORDER BY fetched_at, fetch_id) FILTER (error IS NOT NULL) AS last_error
    FROM provider_responses
    GROUP BY ALL
), landed AS (
    SELECT run_date, ticker, count(*) AS landed_rows FROM ($ingest_to_bronze) GROUP BY ALL
)
SELECT run_date, ticker,
       CASE WHEN landed_rows > 0 THEN 'uploaded' WHEN answered THEN 'skipped' WHEN calls > 0 THEN 'failed'
            ELSE 'not_asked' END AS outcome,
       coalesce(calls, 0) AS calls, coalesce(landed_rows, 0) AS landed_rows, last_error
FROM (SELECT run_date, ticker FROM (SELECT DISTINCT run_date FROM provider_responses), funds)
LEFT JOIN asked USING (run_date, ticker)
LEFT JOIN landed USING (run_date, ticker)
