WITH moves AS (
    SELECT symbol, tradedate, round(adjclose * 100)::HUGEINT AS price,
           lag(round(adjclose * 100)::HUGEINT) OVER w AS old, row_number() OVER w AS bar_no,
           CASE WHEN symbol LIKE '%.BJ' THEN 30
                WHEN regexp_matches(symbol, '^(300|301|688)') THEN 20 ELSE 10 END AS limit_pct
    FROM stock_prices WHERE adjclose > 0 AND symbol != '000001.SH'
    WINDOW w AS (PARTITION BY symbol ORDER BY tradedate)),
limited AS (
    SELECT *, bar_no - row_number() OVER (PARTITION BY symbol, price > old ORDER BY bar_no) AS run
    FROM moves WHERE 200 * abs(price - old) >= (2 * limit_pct - 1) * old)
SELECT symbol, tradedate, limit_pct, 100 * (price - old) / old AS change_pct,
       if(price > old, 1, -1) AS direction,
       (row_number() OVER (PARTITION BY symbol, price > old, run ORDER BY bar_no))::INT AS streak
FROM limited
