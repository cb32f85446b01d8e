SELECT account_id, symbol, signal_date, trade_gap,
       CASE WHEN trade_gap > 2 THEN 'expired' WHEN shares IS NOT NULL THEN 'skip_dup'
            WHEN c IS NULL THEN 'skip_no_data'
            WHEN planned_buy_price > 0 AND planned_buy_price >= l / 100 THEN 'touch'
            WHEN signal_strength >= 2 AND o > 0
             AND 100 * o <= 102 * round(100 * coalesce(signal_close, planned_buy_price)) THEN 'strong_open'
            ELSE 'skip_no_touch' END AS verdict,
       CASE verdict WHEN 'touch' THEN planned_buy_price WHEN 'strong_open' THEN o / 100 END AS fill_price
FROM (SELECT *, (SELECT count(*) FROM {{trading_days}} WHERE tradedate > signal_date)::INT AS trade_gap
      FROM pending_orders WHERE status = 0)
LEFT JOIN virtual_portfolio USING (account_id, symbol)
LEFT JOIN (FROM {{forward_cents}} WHERE age = 0) USING (symbol)
WHERE trade_gap > 0
