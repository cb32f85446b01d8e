-- The first sync has merged the rows through 2025-05-15; a month is settled if it has no later one.
SELECT date_trunc('month', bar_time)::DATE AS month_start, count(*) AS n_deliveries,
       CASE WHEN max(bar_time)::DATE <= '2025-05-15' THEN 'settled'
            WHEN min(bar_time)::DATE <= '2025-05-15' THEN 'changed' ELSE 'new' END AS state
FROM feature_bars
WHERE bar_time::DATE BETWEEN (SELECT min(cal_date) FROM trade_calendar) AND '2025-06-30'
GROUP BY month_start
