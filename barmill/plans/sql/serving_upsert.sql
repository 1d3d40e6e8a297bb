WITH stored AS (
    WITH history AS (SELECT * FROM silver_bars WHERE run_date < (SELECT max(run_date) FROM silver_bars))
    SELECT * FROM ($serving_rows)
), incoming AS ($serving_table_refresh)
SELECT incoming.*,
       CASE WHEN stored.ticker IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM incoming THEN 'updated'
            ELSE 'unchanged' END AS action
FROM incoming LEFT JOIN stored ON stored.date = incoming.date AND stored.ticker = incoming.ticker
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN incoming USING (date, ticker)
