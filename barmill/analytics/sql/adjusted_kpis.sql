WITH history AS ($adjusted_bars)
SELECT * FROM ($history_kpis)
