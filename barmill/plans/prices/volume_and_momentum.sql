SELECT symbol, tradedate,
       CASE WHEN lag(price, 5) OVER w > 0 THEN price / lag(price, 5) OVER w - 1 ELSE 0 END AS ret_5d,
       CASE WHEN lag(price, 20) OVER w > 0 THEN price / lag(price, 20) OVER w - 1 ELSE 0 END AS ret_20d,
       vol_ma5, vol_ma20,
       CASE WHEN lag(vol_ma5) OVER w > 0 THEN volume / lag(vol_ma5) OVER w ELSE 1 END AS volume_ratio
FROM (
    SELECT symbol, tradedate, price::DOUBLE AS price, volume::DOUBLE AS volume,
           avg(volume) OVER (PARTITION BY symbol ORDER BY tradedate ROWS 4 PRECEDING) AS vol_ma5,
           avg(volume) OVER (PARTITION BY symbol ORDER BY tradedate ROWS 19 PRECEDING) AS vol_ma20
    FROM {{adjusted_prices}})
WINDOW w AS (PARTITION BY symbol ORDER BY tradedate)
