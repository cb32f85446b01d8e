-- Part: every breakout of the bar store, in whole numbers.
FROM (
    SELECT *, sum(c) OVER w AS c_sum, count(c) OVER w AS c_n, sum(v) OVER w AS v_sum,
           count(v) OVER w AS v_n, lag(c, 20) OVER (PARTITION BY symbol ORDER BY tradedate) AS c_old
    FROM (SELECT *, round(volume * 100)::HUGEINT AS v FROM {{adjusted_cents}})
    WINDOW w AS (PARTITION BY symbol ORDER BY tradedate ROWS 19 PRECEDING))
WHERE c * c_n > c_sum AND 2 * v * v_n > 3 * v_sum AND amount > 30000 AND c_old > 0
