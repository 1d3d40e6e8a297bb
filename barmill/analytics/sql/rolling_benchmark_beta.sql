WITH bars AS ($current_bars), pairs AS (
    SELECT own.ticker, date, own.bar_return AS y, market.bar_return AS x
    FROM bars AS own JOIN bars AS market USING (date)
    WHERE market.ticker = 'UQZEXO' AND own.ticker <> 'UQZEXO' AND x IS NOT NULL AND y IS NOT NULL
)
SELECT ticker, date,
       CASE WHEN min(x) OVER recent = max(x) OVER recent THEN NULL
            WHEN min(y) OVER recent = max(y) OVER recent THEN 0
            ELSE regr_slope(y, x) OVER recent END AS beta,
       CASE WHEN min(x) OVER recent < max(x) OVER recent AND min(y) OVER recent < max(y) OVER recent
            THEN corr(y, x) OVER recent END AS correlation
FROM pairs
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(*) OVER recent = 60
