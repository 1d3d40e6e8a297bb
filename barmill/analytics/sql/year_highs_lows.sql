SELECT ticker, date, max(close) OVER span AS high_52w, min(close) OVER span AS low_52w,
       (high_52w - close) / high_52w * 100 AS below_high_pct,
       coalesce(close > max(close) OVER earlier, false) AS new_high,
       coalesce(close < min(close) OVER earlier, false) AS new_low
FROM ($current_bars)
WINDOW span AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 364 DAY PRECEDING),
       earlier AS (PARTITION BY ticker ORDER BY date
                   RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
