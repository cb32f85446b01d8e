FROM (SELECT *, true AS synced FROM {{recent_feed_bars}}
      UNION ALL BY NAME SELECT *, false AS synced FROM stock_prices)
QUALIFY row_number() OVER (PARTITION BY symbol, tradedate ORDER BY synced DESC) = 1
