WITH candles AS (FROM {{forward_cents}} WHERE age <= 120)
SELECT symbol, tradedate, c / 100 AS close, volume, mean / 100 AS ma20, std / 100 AS std20,
       tr_sum / tr_n / 100 AS atr14, v_sum / v_n / 100 AS prior_volume, c5 / 100 AS close_5,
       c20 / 100 AS close_20
FROM {{screen_conditions}}
WHERE age = 0 AND candidate
