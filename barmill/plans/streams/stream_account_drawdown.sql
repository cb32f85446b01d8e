SELECT account_id, count(*) AS n_days, max(nav_date) AS last_date,
       arg_max(total_assets, nav_date) AS last_assets, max(total_assets) AS peak_assets,
       max(drawdown) AS max_drawdown
FROM account_history JOIN {{net_value_curve}} USING (account_id, nav_date)
GROUP BY account_id
