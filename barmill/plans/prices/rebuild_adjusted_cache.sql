WITH backward AS {{adjusted_cents}},
last_ratios AS (
    SELECT symbol, nullif(num, 0) AS last_num, den AS last_den FROM backward WHERE raw_close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY tradedate DESC) = 1),
both_ways AS (
    SELECT *, list_transform([o, h, l, c], lambda p:
                  list_reduce([p * last_den, last_num], lambda n, d: {{quotient_half_away}})) AS q
    FROM backward LEFT JOIN last_ratios USING (symbol)
    WHERE tradedate IN (SELECT DISTINCT tradedate FROM stock_prices ORDER BY 1 DESC LIMIT 320))
SELECT symbol, tradedate, o / 100 AS hfq_open, h / 100 AS hfq_high, l / 100 AS hfq_low,
       c / 100 AS hfq_close, q[1] / 100 AS qfq_open, q[2] / 100 AS qfq_high, q[3] / 100 AS qfq_low,
       q[4] / 100 AS qfq_close, volume, amount
FROM both_ways
