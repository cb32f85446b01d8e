SELECT account_id, nav_date AS report_date,
       (SELECT least(count(*), 20) FROM {{daily_signal_screen}}) AS n_picks,
       (SELECT count(*) FROM pending_orders o WHERE o.account_id = c.account_id AND status = 0) AS n_pending,
       (SELECT count(*) FROM trade_history t WHERE t.account_id = c.account_id AND trade_date = nav_date)
           AS n_trades,
       (SELECT count(*) FROM {{portfolio_valuation}} v WHERE v.account_id = c.account_id) AS n_portfolio,
       c.total_assets, daily_pnl, round(c.total_assets - init_capital, 2) AS total_pnl
FROM {{daily_account_close}} c JOIN account_state USING (account_id)
