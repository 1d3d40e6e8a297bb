SELECT gold.*
FROM ($silver_to_gold) AS gold
WHERE date >= (SELECT min(date) FROM silver_bars
               WHERE ticker = gold.ticker AND run_date = (SELECT max(run_date) FROM silver_bars))
