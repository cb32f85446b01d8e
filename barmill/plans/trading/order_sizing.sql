SELECT account_id, symbol, signal_date, 3000000 / budget_den AS risk_weight,
       target / budget_den / 10000 AS target_cash, shares::BIGINT AS shares,
       shares * price_cents / 100 AS gross,
       list_reduce([shares * price_cents, 2000], lambda n, d: {{quotient_half_even}}) / 100 AS fee,
       gross + fee AS cost,
       list_reduce(if(c > 0, [price_cents * hfq, c], [price_cents, 1]),
                   lambda n, d: {{quotient_half_even}}) / 100 AS buy_price_hfq
FROM (
    SELECT *, least(budget_num, opening_capacity * budget_den) AS target,
           greatest(least(target, opening_cash * budget_den), 0) // (lot_cost * budget_den) * 100 AS shares
    FROM {{budgeted_orders}} WHERE can_buy AND fill_price IS NOT NULL)
JOIN (FROM {{forward_cents}} WHERE age = 0) USING (symbol)
