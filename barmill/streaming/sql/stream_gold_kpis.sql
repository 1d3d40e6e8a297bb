SELECT * FROM ($all_kpis)
