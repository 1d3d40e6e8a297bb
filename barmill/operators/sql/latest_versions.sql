-- Per ticker and date, the row of `history` from the latest run.
SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY run_date DESC) = 1
