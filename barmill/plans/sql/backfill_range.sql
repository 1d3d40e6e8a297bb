WITH raw AS ($ingest_to_bronze), history AS ($silver_after_rerun)
SELECT * FROM ($history_kpis) WHERE date <= (SELECT max(run_date) FROM provider_responses)
