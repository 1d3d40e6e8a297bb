WITH rolled AS (
    SELECT ticker, period, date_trunc(period, date)::DATE AS period_start,
           arg_min(open, date) FILTER (open > 0 AND NOT isnan(open)) AS open,
           max(high) FILTER (high > 0 AND NOT isnan(high)) AS high,
           min(low) FILTER (low > 0 AND NOT isnan(low)) AS low,
           arg_max(close, date) AS close, TRY_CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM ($current_bars))
    GROUP BY ALL
)
SELECT *, (close - lag(close) OVER by_start) / lag(close) OVER by_start * 100 AS return_pct
FROM rolled
WINDOW by_start AS (PARTITION BY ticker, period ORDER BY period_start)
