FROM (FROM {{latest_feed_versions}} UNION ALL BY NAME FROM stock_prices)
QUALIFY row_number() OVER (PARTITION BY symbol, tradedate ORDER BY ingest_seq NULLS LAST) = 1
