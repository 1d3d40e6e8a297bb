WITH stored AS (
    WITH history AS (SELECT * FROM silver_bars)
    SELECT * FROM ($serving_rows) WHERE date <= DATE '2024-03-01'
), loaded AS (
    WITH raw AS (SELECT * FROM ($ingest_to_bronze) WHERE run_date = DATE '2024-03-01'),
         history AS ($silver_after_rerun)
    SELECT * FROM ($serving_rows) WHERE date <= DATE '2024-03-01'
)
SELECT loaded.*,
       CASE WHEN stored.ticker IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM loaded THEN 'updated'
            ELSE 'unchanged' END AS action
FROM loaded LEFT JOIN stored ON stored.date = loaded.date AND stored.ticker = loaded.ticker
