FROM (
    SELECT DISTINCT symbol, tradedate::DATE AS tradedate, round(high * 100) / 100 AS high,
           round(low * 100) / 100 AS low, round(open * 100) / 100 AS open,
           round(close * 100) / 100 AS close, round(adjclose * 100) / 100 AS adjclose,
           round(volume) AS volume, round(amount * 100) / 100 AS amount
    FROM legacy_prices)
WHERE symbol IS NOT NULL AND tradedate IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY symbol, tradedate) = 1
