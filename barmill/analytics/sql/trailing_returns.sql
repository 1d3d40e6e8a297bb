WITH bars AS ($adjusted_bars), spans AS (
    UNPIVOT (
        SELECT ticker, close,
               date - 7 AS week_pct,
               (date - INTERVAL 1 MONTH)::DATE AS month_pct,
               (date - INTERVAL 3 MONTH)::DATE AS quarter_pct,
               make_date(year(date) - 1, 12, 31) AS year_to_date_pct,
               (date - INTERVAL 1 YEAR)::DATE AS year_pct
        FROM bars
        WHERE date = $today
    ) ON COLUMNS('_pct') INTO NAME span VALUE start
), returns AS (
    SELECT spans.ticker, spans.close, span, (spans.close - bars.close) / bars.close * 100 AS return_pct
    FROM spans ASOF LEFT JOIN bars ON bars.ticker = spans.ticker AND bars.date <= start
)
SELECT * FROM returns
PIVOT (first(return_pct) FOR span IN ('week_pct', 'month_pct', 'quarter_pct', 'year_to_date_pct', 'year_pct'))
