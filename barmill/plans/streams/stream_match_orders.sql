SELECT account_id, symbol, signal_date, outcome,
       coalesce(fill_date, (SELECT tradedate FROM {{trading_days}} WHERE tradedate > signal_date
                            ORDER BY tradedate LIMIT 1 OFFSET 2)) AS event_date,
       fill_price
FROM {{order_first_fills}} JOIN pending_orders USING (account_id, symbol, signal_date)
WHERE status = 0 AND outcome <> 'pending'
