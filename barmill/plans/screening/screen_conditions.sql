-- Part: the screen's measures and conditions on the table called candles, in whole numbers.
WITH totals AS (
    SELECT *, round(volume * 100)::HUGEINT AS v, count(*) OVER w20 AS k, sum(c) OVER w20 AS total,
           k * sum(c * c) OVER w20 - total * total AS spread, nullif(k * (k - 1), 0) AS pairs,
           sum(round(volume * 100)::HUGEINT) OVER before AS v_sum, count(volume) OVER before AS v_n,
           lag(c, 5) OVER w AS c5, lag(c, 20) OVER w AS c20, coalesce(lag(c) OVER w, c) AS c1,
           greatest(h - l, abs(h - c1), abs(l - c1)) AS tr
    FROM candles
    WINDOW w AS (PARTITION BY symbol ORDER BY tradedate),
           w20 AS (PARTITION BY symbol ORDER BY tradedate ROWS 19 PRECEDING),
           before AS (PARTITION BY symbol ORDER BY tradedate ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
rises AS (
    SELECT *, total * lag(k) OVER u > lag(total) OVER u * k AS ma_rose,
           spread * lag(pairs) OVER u > lag(spread) OVER u * pairs AS std_rose,
           sum(tr) OVER (u ROWS 13 PRECEDING) AS tr_sum, count(*) OVER (u ROWS 13 PRECEDING) AS tr_n
    FROM totals WINDOW u AS (PARTITION BY symbol ORDER BY tradedate))
SELECT *, total / k AS mean, sqrt(spread / pairs) AS std, v * v_n > v_sum AS vol_ok,
       ma_rose AND lag(ma_rose) OVER t AS ma_ok, std_rose AND lag(std_rose) OVER t AS band_ok,
       vol_ok AND ma_ok AND band_ok AND v > 0 AND c > 0 AS candidate
FROM rises WINDOW t AS (PARTITION BY symbol ORDER BY tradedate)
