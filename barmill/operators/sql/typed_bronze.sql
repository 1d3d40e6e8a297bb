WITH raw AS (SELECT * FROM bronze_bars)
SELECT * FROM ($typed_rows)
