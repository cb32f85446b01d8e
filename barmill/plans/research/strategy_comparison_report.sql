WITH days AS (
    SELECT tradedate, lag(tradedate) OVER (ORDER BY tradedate) AS picked_on FROM {{trading_days}}
    QUALIFY picked_on IS NOT NULL),
picks AS (
    SELECT 'signal' AS strategy, symbol, signal_date AS picked_on FROM {{top_picks_history}}
    UNION ALL SELECT 'breakout', symbol, tradedate FROM {{breakout_history}}
    UNION ALL SELECT 'index', '000001.SH', picked_on FROM days),
daily AS (
    SELECT s.strategy, d.tradedate, count(p.symbol) AS n_picks,
           avg(if(a.adjclose > 0 AND b.adjclose > 0, b.adjclose / a.adjclose - 1, 0)) AS daily_ret
    FROM (SELECT tradedate, unnest(['signal', 'breakout', 'index']) AS strategy FROM days) s
    JOIN days d USING (tradedate)
    LEFT JOIN picks p ON p.strategy = s.strategy AND p.picked_on = d.picked_on
    LEFT JOIN stock_prices a ON a.symbol = p.symbol AND a.tradedate = d.picked_on
    LEFT JOIN stock_prices b ON b.symbol = p.symbol AND b.tradedate = d.tradedate
    GROUP BY ALL),
valued AS (
    SELECT d.*, d.daily_ret - i.daily_ret AS excess_ret,
           product(1 + d.daily_ret) OVER (PARTITION BY d.strategy ORDER BY d.tradedate) AS net_value
    FROM daily d JOIN daily i ON i.strategy = 'index' AND i.tradedate = d.tradedate)
SELECT *, 1 - net_value / greatest(1, max(net_value) OVER (PARTITION BY strategy ORDER BY tradedate))
              AS drawdown
FROM valued
