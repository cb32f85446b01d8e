SELECT tradedate, count(*) FILTER (held IS NULL) AS n_inserted, count(*) FILTER (NOT same) AS n_updated,
       count(*) FILTER (same) AS n_unchanged, count(*) FILTER (fed IS NULL) AS n_store_only
FROM (
    SELECT *, CASE WHEN fed IS NOT NULL AND held IS NOT NULL THEN list_bool_and(list_transform(fed,
                  lambda x, i: coalesce(abs(x - held[i]) < 0.005, x IS NULL AND held[i] IS NULL)))
              END AS same
    FROM (SELECT symbol, tradedate, [high, low, open, close, adjclose, volume, amount] AS fed
          FROM {{clean_feed_bars}})
    FULL JOIN (SELECT symbol, tradedate, [high, low, open, close, adjclose, volume, amount] AS held
               FROM stock_prices) USING (symbol, tradedate))
GROUP BY tradedate
