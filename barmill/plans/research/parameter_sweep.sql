WITH settings AS {{setting_grid}}
SELECT alpha, beta, valid_days, max_hold_days, extra_exits,
       (SELECT count(*) FROM {{signal_history}}) AS n_signals, count(entry_date) AS n_filled,
       count(net_return) AS n_closed, avg((net_return > 0)::INT) AS win_rate, avg(net_return) AS mean_return
FROM settings LEFT JOIN {{setting_trades}} USING (alpha, beta, valid_days, max_hold_days, extra_exits)
GROUP BY alpha, beta, valid_days, max_hold_days, extra_exits
