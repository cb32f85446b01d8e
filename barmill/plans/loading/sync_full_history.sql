SELECT * EXCLUDE (synced),
       arg_max(adjclose / nullif(close, 0), synced::INT) FILTER (close > 0 AND adjclose > 0)
           OVER (PARTITION BY symbol, tradedate) AS hfq_factor
FROM (SELECT *, true AS synced FROM {{clean_feed_bars}}
      WHERE tradedate BETWEEN (SELECT min(cal_date) FROM trade_calendar) AND '2025-06-30'
      UNION ALL BY NAME SELECT *, false AS synced FROM stock_prices)
QUALIFY row_number() OVER (PARTITION BY symbol, tradedate ORDER BY synced DESC) = 1
