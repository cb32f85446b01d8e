SELECT symbol, reference_date, tradedate AS bar_date, coalesce(adjclose / close, 1) AS last_ratio
FROM stock_prices
JOIN (SELECT max(tradedate) AS reference_date FROM stock_prices GROUP BY date_trunc('month', tradedate))
    ON tradedate <= reference_date
WHERE close > 0
QUALIFY row_number() OVER (PARTITION BY symbol, reference_date ORDER BY tradedate DESC) = 1
