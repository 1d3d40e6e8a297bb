WITH bars AS ($current_bars), days AS (
    SELECT ticker, date
    FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ticker)
    JOIN market_days ON is_open AND date BETWEEN first_date AND last_date
)
SELECT days.ticker, days.date, bars.date AS source_date, close,
       CASE WHEN bars.date < days.date THEN 0 ELSE volume END AS volume, bars.date < days.date AS filled
FROM days ASOF JOIN bars ON days.ticker = bars.ticker AND days.date >= bars.date
