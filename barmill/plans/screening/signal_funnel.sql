WITH candles AS {{adjusted_cents}}
SELECT tradedate, count(*) AS n_bars, count(*) - count(volume) AS vol_null,
       count(*) FILTER (vol_ok) AS vol_ok, count(*) FILTER (ma_ok) AS ma_ok,
       count(*) FILTER (band_ok) AS band_ok, count(*) FILTER (c > 0) AS close_ok
FROM {{screen_conditions}}
GROUP BY tradedate
