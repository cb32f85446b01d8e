SELECT account_id, nav_date, if(init_capital > 0, h.total_assets / init_capital, NULL) AS net_value,
       max(h.total_assets) OVER (PARTITION BY account_id ORDER BY nav_date) AS peak_assets,
       if(peak_assets > 0, (peak_assets - h.total_assets) / peak_assets, 0) AS drawdown
FROM account_history h LEFT JOIN account_state USING (account_id)
