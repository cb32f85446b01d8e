SELECT symbol, tradedate, adjclose / close AS hfq_factor, origin
FROM (SELECT *, 'feed' AS origin FROM {{recent_feed_bars}}
      UNION ALL BY NAME SELECT *, 'backfill' AS origin FROM stock_prices)
WHERE close > 0 AND adjclose > 0
QUALIFY row_number() OVER (PARTITION BY symbol, tradedate ORDER BY origin = 'feed' DESC) = 1
