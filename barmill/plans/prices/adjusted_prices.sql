-- Part: every bar's adjusted close as an exact decimal.
SELECT symbol, tradedate, volume::DECIMAL(30, 2) AS volume, amount,
       if(adjclose IS NULL OR close = 0, close, adjclose)::DECIMAL(30, 2) AS price
FROM stock_prices
