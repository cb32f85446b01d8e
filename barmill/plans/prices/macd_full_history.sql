WITH RECURSIVE numbered AS (
    SELECT symbol, tradedate, price::DOUBLE AS price,
           row_number() OVER (PARTITION BY symbol ORDER BY tradedate) AS n
    FROM {{adjusted_prices}}),
means(symbol, tradedate, n, ema12, ema26, macd_signal) AS (
    SELECT symbol, tradedate, n, price, price, 0::DOUBLE FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.tradedate, b.n, ema12 + (price - ema12) * 2 / 13 AS fast,
           ema26 + (price - ema26) * 2 / 27 AS slow, macd_signal + (fast - slow - macd_signal) / 5
    FROM means m JOIN numbered b ON b.symbol = m.symbol AND b.n = m.n + 1)
SELECT symbol, tradedate, ema12, ema26, ema12 - ema26 AS macd, macd_signal, macd - macd_signal AS hist
FROM means
