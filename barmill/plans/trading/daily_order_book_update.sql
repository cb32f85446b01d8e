WITH placed AS (
    SELECT account_id, symbol, tradedate AS signal_date, planned_buy_price, close AS signal_close,
           0 AS trade_type, 0 AS status, signal_strength, atr_pct
    FROM (SELECT account_id, unnest((SELECT list(s) FROM {{daily_signal_screen}} s WHERE pick_rank <= 20),
                                    recursive := true)
          FROM account_state)
    ANTI JOIN virtual_portfolio USING (account_id, symbol))
FROM placed
UNION ALL BY NAME
SELECT * REPLACE (
    if(status = 0 AND (SELECT count(*) FROM {{trading_days}} WHERE tradedate > signal_date) > 2, 2, status)
        AS status)
FROM pending_orders ANTI JOIN placed USING (account_id, symbol, signal_date)
