WITH legs AS (
    SELECT account_id, symbol, trade_date, trade_type = 0 AS is_buy, sum(shares)::BIGINT AS shares,
           sum(shares * price::DECIMAL(18, 2)) AS worth, sum(coalesce(fee, 0)::DECIMAL(18, 2)) AS fee,
           row_number() OVER (PARTITION BY account_id, symbol ORDER BY trade_date, is_buy) AS place
    FROM (SELECT DISTINCT * FROM trade_history WHERE trade_date IS NOT NULL AND shares IS NOT NULL)
    GROUP BY account_id, symbol, trade_date, is_buy)
SELECT b.account_id, b.symbol, b.trade_date AS buy_date, s.trade_date AS sell_date,
       b.shares AS shares_bought, s.shares AS shares_sold, (b.worth + b.fee)::DOUBLE AS cost,
       (s.worth - s.fee)::DOUBLE AS proceeds, (s.worth - s.fee - b.worth - b.fee)::DOUBLE AS net_profit,
       (s.trade_date - b.trade_date)::INT AS days_held
FROM legs b
LEFT JOIN legs s ON s.account_id = b.account_id AND s.symbol = b.symbol AND s.place = b.place + 1
                AND NOT s.is_buy
WHERE b.is_buy
