WITH raw AS (SELECT * FROM ($ingest_to_bronze) WHERE run_date = DATE '2024-03-01'),
     history AS ($silver_after_rerun)
SELECT * FROM ($history_kpis) WHERE date <= DATE '2024-03-01'
