WITH lists AS (
    SELECT symbol, list(c ORDER BY tradedate) AS series,
           list(round(volume * 100)::HUGEINT ORDER BY tradedate) AS volumes
    FROM {{forward_cents}} WHERE age <= 90 GROUP BY symbol)
SELECT account_id, symbol, signal_date, len(series)::INT AS n_bars,
       CASE WHEN n_bars < 20 THEN 'short_history'
            WHEN list_sum(volumes[-6:-2]) > 0
             AND 2 * volumes[-1] * list_count(volumes[-6:-2]) < list_sum(volumes[-6:-2]) THEN 'low_volume'
            WHEN 2000 * series[-1] < 99 * list_sum(series[-20:]) THEN 'below_ma20'
            WHEN n_bars >= 40 AND (m.hist <= 0 OR (m.hist < m.hist_1 AND m.hist_1 < m.hist_2))
                THEN 'weak_macd'
            ELSE 'confirmed' END AS confirmation
FROM {{order_price_check}} JOIN (SELECT *, {{macd_recursion}} AS m FROM lists) USING (symbol)
WHERE verdict = 'touch'
