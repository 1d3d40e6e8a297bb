WITH notices AS (
    SELECT * FROM fund_actions QUALIFY action_id = max(action_id) OVER (PARTITION BY ticker, ex_date, kind)
), factors AS (
    SELECT bars.date, bars.ticker, open, high, low, close, volume,
           coalesce(product(price_factor), 1) AS factor,
           coalesce(product(price_factor) FILTER (kind = 'split'), 1) AS split_factor
    FROM ($current_bars) AS bars
    LEFT JOIN (SELECT * FROM notices WHERE ex_date <= $today AND isfinite(price_factor) AND price_factor > 0) AS due
           ON due.ticker = bars.ticker AND ex_date > bars.date AND ex_date > run_date
    GROUP BY ALL
)
SELECT date, ticker, factor, open * factor AS open, high * factor AS high, low * factor AS low,
       close * factor AS close, volume / split_factor AS volume
FROM factors
