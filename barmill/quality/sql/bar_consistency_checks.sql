WITH prices AS (
    SELECT ticker, date, run_date, close,
           CASE WHEN NOT isnan(open) THEN open END AS open,
           CASE WHEN NOT isnan(high) THEN high END AS high,
           CASE WHEN NOT isnan(low) THEN low END AS low
    FROM silver_bars
), checked AS (
    SELECT ticker, date, run_date, unnest([
        CASE WHEN open IS NULL OR high IS NULL OR low IS NULL THEN 'missing_price' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 THEN 'nonpositive_price' END,
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN high >= low AND (open > high OR open < low OR close > high OR close < low)
             THEN 'outside_range' END,
        CASE WHEN date NOT IN (SELECT date FROM market_days WHERE is_open) THEN 'closed_day' END,
        CASE WHEN date > run_date THEN 'future_date' END,
        CASE WHEN ticker NOT IN (SELECT ticker FROM funds) THEN 'unknown_ticker' END]) AS issue
    FROM prices
)
SELECT * FROM checked WHERE issue IS NOT NULL
