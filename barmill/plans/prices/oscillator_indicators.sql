WITH RECURSIVE moves AS (
    SELECT symbol, tradedate, volume, row_number() OVER by_date AS n,
           coalesce(c - lag(c) OVER by_date, 0)::DOUBLE AS move,
           min(l) OVER last_nine AS lowest, max(h) OVER last_nine AS highest,
           if(highest > lowest, 100 * (c - lowest) / (highest - lowest), 50) AS rsv
    FROM {{adjusted_cents}} SEMI JOIN (FROM stock_prices WHERE adjclose > 0) USING (symbol, tradedate)
    WHERE least(o, h, l, c) > 0
    WINDOW by_date AS (PARTITION BY symbol ORDER BY tradedate), last_nine AS (by_date ROWS 8 PRECEDING)),
means(symbol, n, gain, loss, kdj_k, kdj_d) AS (
    SELECT DISTINCT symbol, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 50::DOUBLE, 50::DOUBLE FROM moves
    UNION ALL
    SELECT b.symbol, b.n,
           gain + (greatest(move, 0) - if(b.n > 15, gain, 0)) / 14,
           loss + (greatest(-move, 0) - if(b.n > 15, loss, 0)) / 14,
           kdj_k + (rsv - kdj_k) / 3 AS k, kdj_d + (k - kdj_d) / 3
    FROM means m JOIN moves b ON b.symbol = m.symbol AND b.n = m.n + 1)
SELECT symbol, tradedate,
       CASE WHEN n < 15 THEN NULL WHEN gain + loss = 0 THEN 50 ELSE 100 * gain / (gain + loss) END AS rsi14,
       rsv, kdj_k, kdj_d, 3 * kdj_k - 2 * kdj_d AS kdj_j,
       sum(sign(move) * coalesce(volume, 0)) OVER (PARTITION BY symbol ORDER BY n) AS obv
FROM moves JOIN means USING (symbol, n)
