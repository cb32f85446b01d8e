SELECT symbol, coalesce(holders, 0) AS n_holders, coalesce(held, 0)::BIGINT AS held_shares,
       coalesce(waiting, 0) AS n_open_orders, coalesce(worth, 0) AS market_value,
       if(usual > 0, held_shares / (100 * usual), NULL) AS days_to_sell
FROM (SELECT symbol, count(*) AS holders, sum(shares) AS held, sum(market_value) AS worth
      FROM {{portfolio_valuation}} GROUP BY symbol)
FULL JOIN (SELECT symbol, count(*) AS waiting FROM pending_orders WHERE status = 0 GROUP BY symbol)
    USING (symbol)
LEFT JOIN (SELECT symbol, list_avg(list(volume ORDER BY tradedate DESC)[1:20]) AS usual
           FROM stock_prices GROUP BY symbol) USING (symbol)
