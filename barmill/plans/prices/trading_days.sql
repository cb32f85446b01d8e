-- Part: the store's dates, numbered.
SELECT tradedate, row_number() OVER (ORDER BY tradedate) AS day_no
FROM (SELECT DISTINCT tradedate FROM stock_prices)
