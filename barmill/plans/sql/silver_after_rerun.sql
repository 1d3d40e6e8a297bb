-- Silver once the runs in `raw` have replaced their stored rows.
SELECT * FROM silver_bars WHERE run_date NOT IN (SELECT run_date FROM raw)
UNION ALL BY NAME
SELECT * FROM ($cleaned_rows)
