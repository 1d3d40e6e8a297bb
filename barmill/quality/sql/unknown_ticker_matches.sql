WITH strays AS (
    SELECT DISTINCT ticker, date,
           (SELECT min(ticker) FROM funds WHERE upper(trim(ticker)) = upper(trim(stored.ticker)) HAVING count(*) = 1)
               AS fund
    FROM silver_bars AS stored
    WHERE ticker NOT IN (SELECT ticker FROM funds)
)
SELECT ticker, fund, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
       count(fund) FILTER (NOT EXISTS (SELECT 1 FROM silver_bars WHERE ticker = fund AND date = strays.date))
           AS recoverable_bars
FROM strays
GROUP BY ticker, fund
