WITH pairs AS (
    SELECT tradedate, c / before AS momentum, later / c AS outcome
    FROM (SELECT *, lag(c, 20) OVER w AS before, lead(c, 5) OVER w AS later
          FROM {{adjusted_cents}} WHERE symbol <> '000001.SH'
          WINDOW w AS (PARTITION BY symbol ORDER BY tradedate))
    WHERE before > 0 AND c > 0 AND later > 0),
ranks AS (
    SELECT tradedate, (rank() OVER m + count(*) OVER m) / 2 AS x, (rank() OVER o + count(*) OVER o) / 2 AS y
    FROM pairs
    WINDOW m AS (PARTITION BY tradedate ORDER BY momentum), o AS (PARTITION BY tradedate ORDER BY outcome))
SELECT tradedate, count(*) AS n_symbols,
       if(count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL)
           AS rank_correlation
FROM ranks
GROUP BY tradedate
