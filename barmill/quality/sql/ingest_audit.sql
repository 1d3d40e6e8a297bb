WITH expected AS (
    SELECT ticker, date
    FROM funds JOIN market_days ON date >= coalesce(listed_on, date) AND date <= coalesce(delisted_on, date)
    WHERE is_open
      AND date BETWEEN (SELECT min(run_date) FROM bronze_bars) AND (SELECT max(run_date) FROM bronze_bars)
), matched AS (
    SELECT ticker, date, count(run_date) AS raw_rows, min(run_date) FILTER (reason IS NULL) AS first_valid_run
    FROM expected LEFT JOIN ($typed_bronze) USING (ticker, date)
    GROUP BY ALL
)
SELECT ticker, date,
       CASE WHEN first_valid_run <= date THEN 'landed' WHEN first_valid_run > date THEN 'late'
            WHEN raw_rows > 0 THEN 'rejected' ELSE 'missing' END AS status,
       raw_rows, first_valid_run
FROM matched
