FROM (FROM {{latest_csv_bars}} UNION ALL BY NAME FROM stock_prices)
QUALIFY row_number() OVER (PARTITION BY symbol, tradedate ORDER BY file_name NULLS LAST) = 1
