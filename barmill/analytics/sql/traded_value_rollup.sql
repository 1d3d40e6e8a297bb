WITH labelled AS (
    SELECT ticker, close, volume, coalesce(sector, 'unassigned') AS sector,
           year(date)::INTEGER AS year, month(date)::INTEGER AS month
    FROM ($current_bars) LEFT JOIN funds USING (ticker)
)
SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN year IS NOT NULL THEN 'year'
            WHEN sector IS NOT NULL THEN 'sector' ELSE 'all' END AS level,
       sector, year, month, count(*) AS bars, count(DISTINCT ticker) AS tickers,
       TRY_CAST(sum(volume) AS BIGINT) AS volume, sum(close * volume) AS traded_value
FROM labelled
GROUP BY ROLLUP (sector, year, month)
HAVING count(*) > 0
