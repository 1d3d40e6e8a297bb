-- The current bars on today's basis. Factors are multiplied in date order, which fixes their last digit.
WITH notices AS (
    SELECT * FROM fund_actions QUALIFY action_id = max(action_id) OVER (PARTITION BY ticker, ex_date, kind)
), due AS (
    SELECT ticker, ex_date, product(price_factor) AS price, product(price_factor) FILTER (kind = 'split') AS split
    FROM notices
    WHERE ex_date <= $today AND isfinite(price_factor) AND price_factor > 0
    GROUP BY ALL
), factors AS (
    SELECT date, bars.ticker, run_date, open, high, low, close, volume,
           list_reduce(list(coalesce(price, 1) ORDER BY ex_date), lambda total, next: total * next) AS factor,
           list_reduce(list(coalesce(split, 1) ORDER BY ex_date), lambda total, next: total * next) AS split_factor
    FROM ($current_bars) AS bars
    LEFT JOIN due ON due.ticker = bars.ticker AND ex_date > date AND ex_date > run_date
    GROUP BY date, bars.ticker, run_date, open, high, low, close, volume
)
SELECT date, ticker, run_date, open * factor AS open, high * factor AS high, low * factor AS low,
       close * factor AS close, IF(split_factor = 1, volume, round(volume / split_factor)::BIGINT) AS volume
FROM factors
