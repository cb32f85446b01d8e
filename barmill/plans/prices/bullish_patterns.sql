WITH candles AS {{adjusted_cents}}
FROM {{bullish_shapes}}
