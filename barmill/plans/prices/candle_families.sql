-- Part: the classic families on the table called candles.
WITH both_ways AS (
    SELECT symbol, tradedate, 1 AS direction, o, h, l, c FROM candles
    UNION ALL
    SELECT symbol, tradedate, -1, -o, -l, -h, -c FROM candles),
lagged AS (
    SELECT *, lag(o) OVER w AS o1, lag(c) OVER w AS c1, lag(l) OVER w AS l1,
           lag(o, 2) OVER w AS o2, lag(c, 2) OVER w AS c2
    FROM both_ways
    WINDOW w AS (PARTITION BY symbol, direction ORDER BY tradedate)),
tested AS (
    SELECT symbol, tradedate, direction,
           unnest(['engulfing', 'harami', 'piercing', 'star', 'three_line', 'doji']) AS pattern,
           unnest([
               c > o AND c1 < o1 AND o1 - c1 < c - o AND o1 BETWEEN o AND c AND c1 BETWEEN o AND c,
               c > o AND c1 < o1 AND o BETWEEN c1 AND o1 AND c BETWEEN c1 AND o1,
               c > o AND c1 < o1 AND o < l1 AND 2 * c > o1 + c1 AND c < o1,
               c > o AND c2 < o2 AND 10 * abs(c1 - o1) < 3 * abs(c2 - o2) AND 2 * c > o2 + c2,
               c > o AND c1 > o1 AND c2 > o2 AND c > c1 AND c1 > c2
                   AND o BETWEEN o1 AND c1 AND o1 BETWEEN o2 AND c2,
               direction = 1 AND h > l AND 10 * abs(c - o) <= h - l]) AS found
    FROM lagged)
SELECT symbol, tradedate, pattern, direction FROM tested WHERE found
