-- Part: the last valid CSV line of each bar.
SELECT symbol, tradedate, high, low, open, close, adjclose, volume, amount, file_name
FROM {{parse_csv_bars}} JOIN csv_lines USING (line_seq)
WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY symbol, tradedate ORDER BY line_seq DESC) = 1
