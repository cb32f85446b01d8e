SELECT account_id, coalesce(n, 0) AS n_days, total_assets - init_capital AS total_pnl,
       (growth - 1) * 100 AS total_pnl_pct,
       if(n_returns > 1, (mean - 0.018::DOUBLE / 252) / deviation * sqrt(252), 0) AS sharpe,
       if(n_days >= 2, worst, 0) AS max_drawdown,
       CASE WHEN n_days < 2 THEN 0 WHEN growth >= 0 THEN pow(growth, 252 / n_days) - 1 END AS annual_return,
       if(max_drawdown = 0, 0, annual_return / max_drawdown) AS calmar
FROM (SELECT *, if(init_capital > 0, total_assets / init_capital, NULL) AS growth FROM account_state)
LEFT JOIN (
    SELECT account_id, count(*) AS n, count(DISTINCT daily_ret) AS n_returns, avg(daily_ret) AS mean,
           stddev_samp(daily_ret) AS deviation, max(drawdown) AS worst
    FROM account_history JOIN {{net_value_curve}} USING (account_id, nav_date)
    GROUP BY account_id) USING (account_id)
