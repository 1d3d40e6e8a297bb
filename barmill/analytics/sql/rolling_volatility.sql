SELECT ticker, date,
       stddev_samp(bar_return) OVER (by_date ROWS 29 PRECEDING) * sqrt(252) * 100 AS volatility_pct,
       avg(close) OVER band - 2 * stddev_pop(close) OVER band AS band_low,
       avg(close) OVER band + 2 * stddev_pop(close) OVER band AS band_high
FROM ($current_bars)
WINDOW by_date AS (PARTITION BY ticker ORDER BY date),
       band AS (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING)
