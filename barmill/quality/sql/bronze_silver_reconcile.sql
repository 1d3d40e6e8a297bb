WITH matched AS (
    SELECT run_date, cleaned.close IS NOT NULL AS in_bronze, stored.close IS NOT NULL AS in_silver,
           (cleaned.open, cleaned.high, cleaned.low, cleaned.close, cleaned.volume)
               IS NOT DISTINCT FROM (stored.open, stored.high, stored.low, stored.close, stored.volume) AS equal
    FROM ($bronze_to_silver) AS cleaned FULL JOIN silver_bars AS stored USING (run_date, ticker, date)
), counts AS (
    SELECT run_date,
           count(*) FILTER (NOT in_silver) AS only_bronze,
           count(*) FILTER (NOT in_bronze) AS only_silver,
           count(*) FILTER (equal) AS same,
           count(*) FILTER (in_bronze AND in_silver AND NOT equal) AS different
    FROM (SELECT run_date FROM bronze_bars UNION SELECT run_date FROM silver_bars)
    LEFT JOIN matched USING (run_date)
    GROUP BY run_date
)
SELECT *, CASE WHEN run_date NOT IN (SELECT run_date FROM silver_bars) THEN 'not_promoted'
               WHEN run_date NOT IN (SELECT run_date FROM bronze_bars) THEN 'no_bronze'
               WHEN only_bronze + only_silver + different = 0 THEN 'in_step'
               ELSE 'out_of_step' END AS status
FROM counts
