-- Part: the checked orders with their account's money in ten-thousandths of currency. The order's
-- budget is budget_num / budget_den, and a lot costs lot_cost.
SELECT account_id, symbol, signal_date, verdict, fill_price, can_buy, n_holdings,
       if(atr_pct > 0, atr_pct, 0.03) AS atr, round(fill_price * 100)::HUGEINT AS price_cents,
       price_cents * 10005 AS lot_cost, round(available_cash * 10000)::HUGEINT AS opening_cash,
       round(capacity * 10000)::HUGEINT AS opening_capacity,
       round(base_budget * 10000)::HUGEINT * 3000000 AS budget_num,
       round(least(greatest(atr, 0.015), 0.06) * 100000000)::HUGEINT AS budget_den
FROM {{order_price_check}}
JOIN pending_orders USING (account_id, symbol, signal_date)
JOIN {{account_buying_capacity}} USING (account_id)
JOIN account_state USING (account_id)
