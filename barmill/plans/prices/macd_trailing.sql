SELECT symbol, tradedate, len(series)::INT AS n_bars, m.macd, m.macd_1, m.hist, m.hist_1, m.hist_2
FROM (
    SELECT *, {{macd_recursion}} AS m
    FROM (
        SELECT *, list(price) OVER (
            PARTITION BY symbol ORDER BY tradedate RANGE INTERVAL 60 DAYS PRECEDING) AS series
        FROM {{adjusted_prices}}))
