SELECT tradedate,
       (row_number() OVER (PARTITION BY tradedate ORDER BY momentum_pct DESC, symbol))::INT AS pick_rank,
       symbol, c / 100 AS price, momentum_pct, volume_ratio
FROM (
    SELECT *,
           list_reduce([(c - c_old) * 10000, c_old], lambda n, d: {{quotient_half_away}}) / 100
               AS momentum_pct,
           list_reduce([v * v_n * 100, nullif(v_sum, 0)], lambda n, d: {{quotient_half_away}}) / 100
               AS volume_ratio
    FROM {{breakout_bars}})
QUALIFY pick_rank <= 15
