WITH choice AS (
    SELECT EXISTS (FROM stock_prices WHERE tradedate <= '1990-01-01') AS complete),
route AS MATERIALIZED (
    SELECT CASE WHEN complete AND EXISTS {{recent_feed_bars}} THEN 'recent'
                WHEN NOT complete AND EXISTS (
                    FROM {{clean_feed_bars}}
                    WHERE tradedate BETWEEN (SELECT min(cal_date) FROM trade_calendar) AND '2025-06-30')
                    THEN 'full'
                WHEN EXISTS {{latest_csv_bars}} THEN 'csv' END AS way
    FROM choice),
merged AS MATERIALIZED (
    SELECT symbol, tradedate, high, low, open, close, adjclose, volume, amount
    FROM (SELECT *, 'recent' AS way FROM {{sync_recent_window}}
          UNION ALL BY NAME SELECT *, 'full' AS way FROM {{sync_full_history}}
          UNION ALL BY NAME SELECT *, 'csv' AS way FROM {{load_csv_bars}})
    JOIN route USING (way)
    WHERE tradedate <= '2025-06-30')
FROM (
    WITH stock_prices AS (FROM merged)
    SELECT account_id, run_date, (SELECT if(way = 'csv', 'csv', 'feed') FROM route) AS source,
           (SELECT least(count(*), 20) FROM {{daily_signal_screen}}) AS n_picks,
           n_holdings, n_pending, n_trades, total_assets
    FROM {{daily_strategy_run}})
WHERE run_date IS NOT NULL
