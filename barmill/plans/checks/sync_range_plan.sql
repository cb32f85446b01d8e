SELECT *, (SELECT count(*) FROM trade_calendar WHERE cal_date BETWEEN fetch_from AND '2025-06-27')
              AS n_dates_due
FROM (
    SELECT symbol, min(tradedate) AS first_date, max(tradedate) AS last_date,
           CASE WHEN last_date IS NULL THEN 'bootstrap' WHEN last_date = '2025-06-27' THEN 'current'
                ELSE 'incremental' END AS fetch_mode,
           CASE fetch_mode WHEN 'bootstrap' THEN DATE '2025-06-27' - 90
                           WHEN 'incremental' THEN last_date + 1 END AS fetch_from
    FROM (SELECT symbol FROM stock_prices UNION SELECT symbol FROM {{clean_feed_bars}})
    LEFT JOIN (FROM stock_prices WHERE tradedate <= '2025-06-27') USING (symbol)
    GROUP BY symbol)
