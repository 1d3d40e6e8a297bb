-- Rounding lets copies of one fund tie, whatever the order in which their returns were summed.
SELECT ticker, peer,
       (row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 11) DESC, peer))::INTEGER AS position,
       shared_days, correlation
FROM ($sector_pair_correlations)
QUALIFY position <= 5
