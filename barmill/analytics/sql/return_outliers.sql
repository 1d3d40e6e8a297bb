WITH gaps AS (
    SELECT *, bar_return - median(bar_return) OVER (PARTITION BY ticker) AS gap FROM ($current_bars)
), scored AS (
    SELECT *, gap / nullif(median(abs(gap)) OVER (PARTITION BY ticker), 0) AS score
    FROM gaps
    QUALIFY count(bar_return) OVER (PARTITION BY ticker) >= 30
)
SELECT ticker, date, bar_return * 100 AS return_pct, score,
       EXISTS (SELECT 1 FROM fund_actions
               WHERE ticker = scored.ticker AND kind = 'split' AND ex_date > previous_date AND ex_date <= date)
           AS split_announced
FROM scored
WHERE abs(score) > 10
