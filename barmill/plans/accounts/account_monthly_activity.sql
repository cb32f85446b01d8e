SELECT account_id, date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (book = 'orders') AS n_orders, count(*) FILTER (book = 'trades') AS n_trades,
       (count(DISTINCT day) FILTER (book = 'trades'))::INT AS n_trade_dates,
       count(*) FILTER (book = 'closes') AS n_closes, max(day) FILTER (book = 'closes') AS close_date,
       arg_max(assets, day) FILTER (book = 'closes') AS closing_assets
FROM (SELECT account_id, 'closes' AS book, nav_date AS day, total_assets AS assets FROM account_history
      UNION ALL SELECT account_id, 'orders', signal_date, NULL FROM pending_orders
      UNION ALL SELECT account_id, 'trades', trade_date, NULL FROM trade_history)
GROUP BY account_id, month_start
