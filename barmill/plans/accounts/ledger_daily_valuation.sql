WITH positions AS (
    SELECT account_id, symbol, tradedate, sum(shares * if(trade_type = 0, 1, -1))::BIGINT AS held
    FROM (SELECT DISTINCT * FROM trade_history) JOIN {{trading_days}} ON trade_date <= tradedate
    GROUP BY ALL HAVING held > 0)
SELECT account_id, p.tradedate, count(*) AS n_positions, count(*) - count(close) AS n_unpriced,
       count(*) FILTER (q.tradedate < p.tradedate) AS n_stale,
       coalesce(sum(held * close::DECIMAL(18, 2)), 0)::DOUBLE AS market_value
FROM positions p
ASOF LEFT JOIN (FROM stock_prices WHERE close > 0) q ON p.symbol = q.symbol AND p.tradedate >= q.tradedate
GROUP BY ALL
