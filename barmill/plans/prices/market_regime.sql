WITH latest AS (
    SELECT d.tradedate, list(price ORDER BY i.tradedate DESC)[1:20] AS prices
    FROM {{trading_days}} d
    LEFT JOIN (FROM {{adjusted_prices}} WHERE symbol = '000001.SH') i ON i.tradedate <= d.tradedate
    GROUP BY d.tradedate),
sums AS (
    SELECT tradedate, if(len(prices) = 20, list_sum(prices[1:5]), NULL) AS s5,
           if(len(prices) = 20, list_sum(prices), NULL) AS s20
    FROM latest)
SELECT tradedate, s5::DOUBLE / 5 AS ma5, s20::DOUBLE / 20 AS ma20,
       CASE WHEN s20 IS NULL OR 4 * s5 >= s20 THEN 1.0 WHEN 400 * s5 >= 98 * s20 THEN 0.5 ELSE 0.3
       END::DOUBLE AS position_ratio
FROM sums
