-- Part: the signals on the table called candles, priced in its column quote.
WITH passing AS (
    SELECT *, {{macd_recursion}} AS m
    FROM (SELECT *, list(c) OVER (
              PARTITION BY symbol ORDER BY tradedate RANGE INTERVAL 60 DAYS PRECEDING) AS series
          FROM {{screen_conditions}})
    WHERE candidate AND len(series) >= 34 AND quote > 0),
rounded AS (
    SELECT *, list_transform(
        [[quote * (2 * tr_n * c - tr_sum), 2 * tr_n * c], [quote * 99, 100],
         [tr_sum * 10000, tr_n * c], if(c20 > 0, [(c - c20) * 10000, c20], [0, 1])],
        lambda q: list_reduce(q, lambda n, d: {{quotient_half_even}})) AS r
    FROM passing WHERE m.macd > m.macd_1)
SELECT symbol, tradedate, quote / 100 AS close, if(r[1] > 0, r[1], r[2]) / 100 AS planned_buy_price,
       r[3] / 10000 AS atr_pct, if(c5 > 0, c / c5 - 1, 0) AS ret_5d, if(c20 > 0, c / c20 - 1, 0) AS ret_20d,
       r[4] / 100 AS total_score,
       round_even(100 * (100 * m.macd / c + if(v_sum > 0, v * v_n / v_sum, 1)
                         + (c - mean + 2 * std) / (4 * std)), 0) / 100 AS signal_strength,
       kline_pattern
FROM rounded JOIN {{bullish_shapes}} USING (symbol, tradedate)
