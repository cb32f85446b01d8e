SELECT account_id, coalesce(init_capital, 100000) AS init_capital,
       coalesce(total_assets, 100000) AS total_assets, coalesce(available_cash, 100000) AS available_cash,
       updated_at IS NULL AS created,
       (SELECT count(*) FROM pending_orders o WHERE o.account_id = ids.account_id AND trade_type IS NULL)
           AS orders_repaired
FROM (SELECT account_id FROM account_state UNION SELECT account_id FROM virtual_portfolio
      UNION SELECT account_id FROM pending_orders UNION SELECT account_id FROM trade_history
      UNION SELECT account_id FROM account_history) ids
LEFT JOIN account_state USING (account_id)
