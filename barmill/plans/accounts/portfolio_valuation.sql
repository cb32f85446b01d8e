SELECT account_id, symbol, lots * 100 AS shares, coalesce(close, buy_price) AS last_price,
       lots * 100 * last_price AS market_value, lots * 100 * buy_price AS cost,
       100 * (price - base) / nullif(base, 0) AS pnl_pct, holding_days,
       CASE WHEN pnl_pct > 8 THEN 'near_target' WHEN holding_days >= 199 THEN 'near_limit'
            WHEN pnl_pct < 0 THEN 'loss' ELSE 'hold' END AS advice
FROM (
    SELECT *, list_reduce([shares, 100], lambda n, d: {{quotient_half_even}}) AS lots,
           round(100 * coalesce(buy_price_hfq, buy_price)) AS base,
           coalesce(round(100 * if(adjclose IS NULL OR close = 0, close, adjclose)), base) AS price,
           ((SELECT max(tradedate) FROM stock_prices) - buy_date)::INT AS holding_days
    FROM virtual_portfolio
    LEFT JOIN (FROM stock_prices WHERE tradedate = (SELECT max(tradedate) FROM stock_prices)) USING (symbol))
WHERE lots >= 1
