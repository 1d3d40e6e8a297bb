SELECT * FROM ($all_kpis) WHERE date <= DATE '2023-06-30'
