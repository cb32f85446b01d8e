-- Part: the clean feed bars of the incremental sync's dates.
FROM {{clean_feed_bars}}
WHERE tradedate IN (
    SELECT cal_date FROM trade_calendar WHERE cal_date <= '2025-06-30' ORDER BY 1 DESC LIMIT 150)
