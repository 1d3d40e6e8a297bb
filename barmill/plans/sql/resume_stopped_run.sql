WITH raw AS (SELECT * FROM bronze_bars WHERE run_date NOT IN (SELECT run_date FROM silver_bars)),
     history AS ($silver_after_rerun)
SELECT * FROM ($history_kpis)
WHERE date <= greatest((SELECT max(run_date) FROM bronze_bars), (SELECT max(run_date) FROM silver_bars))
