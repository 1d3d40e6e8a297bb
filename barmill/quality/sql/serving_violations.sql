WITH gold AS ($silver_to_gold), cells AS (
    SELECT ticker, date,
           unnest(['close', 'ma_50', 'ma_200', 'daily_return_pct', 'monthly_return_pct', 'high_low_range_pct'])
               AS column_name,
           unnest([close, ma_50, ma_200, daily_return_pct, monthly_return_pct, high_low_range_pct]) AS value
    FROM gold
)
SELECT ticker, date, column_name, 'overflow' AS reason, value
FROM cells
WHERE abs(TRY_CAST(value::VARCHAR AS DECIMAL(38, 4))) >= CASE WHEN column_name LIKE '%pct' THEN 1e4 ELSE 1e6 END
UNION ALL
SELECT ticker, date, 'ticker', 'too_long', NULL FROM gold WHERE length(ticker) > 10
