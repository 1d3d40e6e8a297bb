SELECT * FROM ($all_kpis) WHERE date <= (SELECT max(run_date) FROM silver_bars)
