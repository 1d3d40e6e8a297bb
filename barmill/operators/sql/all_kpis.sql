WITH history AS (SELECT * FROM silver_bars)
SELECT * FROM ($history_kpis)
