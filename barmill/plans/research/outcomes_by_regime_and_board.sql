SELECT coalesce(trend, 'all') AS regime, coalesce(segment, 'all') AS board, count(*) AS n_trades,
       count(net_return) AS n_closed, avg((net_return > 0)::INT) AS win_rate, avg(net_return) AS mean_return,
       min(net_return) AS worst_return,
       avg(exit_date - entry_date) FILTER (net_return IS NOT NULL) AS mean_days_held
FROM (
    SELECT *, board AS segment,
           CASE position_ratio WHEN 1 THEN 'strong' WHEN 0.5 THEN 'neutral' ELSE 'weak' END AS trend
    FROM {{signal_outcomes}} JOIN {{stored_boards}} USING (symbol)
    JOIN {{market_regime}} ON tradedate = signal_date)
GROUP BY CUBE (trend, segment)
HAVING count(*) > 0
