-- The mean return of each sector and date.
SELECT sector, date, count(*) AS tickers, avg(bar_return) AS mean_return
FROM ($current_bars) JOIN funds USING (ticker)
WHERE sector IS NOT NULL AND bar_return IS NOT NULL
GROUP BY ALL
