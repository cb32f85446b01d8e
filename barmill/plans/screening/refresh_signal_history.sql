WITH synced AS MATERIALIZED (SELECT * EXCLUDE (synced) FROM {{sync_recent_window}}),
earlier AS MATERIALIZED (FROM {{signal_history}}),
later AS MATERIALIZED (WITH stock_prices AS (FROM synced) FROM {{signal_history}})
SELECT symbol, signal_date,
       CASE WHEN o.signal_close IS NULL THEN 'added' WHEN n.signal_close IS NULL THEN 'removed'
            ELSE 'revised' END AS change_type,
       o.planned_buy_price AS old_buy_price, o.total_score AS old_score,
       o.signal_strength AS old_strength, n.planned_buy_price AS new_buy_price,
       n.total_score AS new_score, n.signal_strength AS new_strength
FROM earlier o FULL JOIN later n USING (symbol, signal_date)
WHERE (o.signal_close, o.planned_buy_price, o.atr_pct, o.total_score, o.signal_strength,
       o.kline_pattern) IS DISTINCT FROM
      (n.signal_close, n.planned_buy_price, n.atr_pct, n.total_score, n.signal_strength,
       n.kline_pattern)
   OR abs(o.ret_5d - n.ret_5d) > 1e-9 OR abs(o.ret_20d - n.ret_20d) > 1e-9
