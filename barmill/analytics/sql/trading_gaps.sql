SELECT ticker, min(days.date) AS gap_start, max(days.date) AS gap_end, count(*) AS open_days,
       previous_close AS close_before, close AS close_after
FROM ($current_bars) AS bars JOIN market_days AS days ON days.date > previous_date AND days.date < bars.date
WHERE is_open
GROUP BY ticker, bars.date, previous_close, close
