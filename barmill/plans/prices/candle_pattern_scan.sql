WITH candles AS {{adjusted_cents}}
FROM {{candle_families}}
