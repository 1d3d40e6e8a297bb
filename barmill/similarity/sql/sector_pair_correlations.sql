-- Every ordered pair of funds of one sector that has a correlation.
WITH moves AS (
    SELECT ticker, sector, date, bar_return FROM ($current_bars) JOIN funds USING (ticker) WHERE bar_return IS NOT NULL
)
SELECT a.ticker, b.ticker AS peer, count(*) AS shared_days, corr(a.bar_return, b.bar_return) AS correlation
FROM moves AS a JOIN moves AS b USING (sector, date)
WHERE a.ticker <> b.ticker
GROUP BY ALL
HAVING count(*) >= 60 AND min(a.bar_return) < max(a.bar_return) AND min(b.bar_return) < max(b.bar_return)
