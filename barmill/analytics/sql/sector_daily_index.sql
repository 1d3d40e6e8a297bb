SELECT sector, date, tickers, 100 * mean_return AS mean_return_pct,
       100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM ($sector_returns)
