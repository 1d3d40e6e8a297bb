WITH bars AS ($current_bars), based AS (
    SELECT bars.*, base.close AS month_base
    FROM bars ASOF LEFT JOIN bars AS base ON bars.ticker = base.ticker AND bars.date - 30 >= base.date
)
SELECT ticker, date, (close - month_base) / month_base * 100 AS return_30d_pct,
       avg(close) OVER (by_date RANGE INTERVAL 49 DAY PRECEDING) AS mean_close_50d,
       avg(close) OVER (by_date RANGE INTERVAL 199 DAY PRECEDING) AS mean_close_200d,
       avg(volume) OVER (by_date RANGE INTERVAL 29 DAY PRECEDING) AS mean_volume_30d,
       count(*) OVER (by_date RANGE INTERVAL 29 DAY PRECEDING) AS bars_30d
FROM based
WINDOW by_date AS (PARTITION BY ticker ORDER BY date)
