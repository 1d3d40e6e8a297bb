SELECT run_date, count(*) AS rows_in,
       count(*) FILTER (reason LIKE 'missing%') AS missing_required,
       count(*) FILTER (reason = 'bad_close') AS bad_close,
       count(*) FILTER (reason = 'bad_volume') AS bad_volume,
       count(*) FILTER (reason IS NULL) - count(DISTINCT (ticker, date)) FILTER (reason IS NULL) AS duplicates,
       count(DISTINCT (ticker, date)) FILTER (reason IS NULL) AS rows_out
FROM ($typed_bronze)
GROUP BY run_date
