WITH calls AS (
    SELECT run_date, ticker,
           bool_or(error IS NULL AND len(data_lines) > 0) AS has_data,
           bool_or(error IS NULL) AS answered,
           bool_or(attempt > 1) AS was_retried
    FROM ($response_lines) SEMI JOIN funds USING (ticker)
    GROUP BY ALL
)
SELECT run_date,
       count(*) FILTER (has_data) AS uploaded,
       count(*) FILTER (answered AND NOT has_data) AS skipped,
       count(*) FILTER (NOT answered) AS failed,
       (SELECT count(*) FROM funds) - count(ticker) AS not_asked,
       count(*) FILTER (was_retried) AS retried
FROM (SELECT DISTINCT run_date FROM provider_responses) LEFT JOIN calls USING (run_date)
GROUP BY run_date
