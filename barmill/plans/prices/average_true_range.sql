SELECT symbol, tradedate, before / 100 AS prev_close, tr / 100 AS true_range,
       avg(tr) OVER (PARTITION BY symbol ORDER BY tradedate ROWS 13 PRECEDING) / 100 AS atr14,
       CASE WHEN c > 0 THEN atr14 * 100 / c END AS atr_pct
FROM (
    SELECT *, lag(c) OVER (PARTITION BY symbol ORDER BY tradedate) AS before,
           greatest(h - l, abs(h - coalesce(before, c)), abs(l - coalesce(before, c))) AS tr
    FROM {{adjusted_cents}})
