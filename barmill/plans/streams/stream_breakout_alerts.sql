SELECT symbol, tradedate, c / 100 AS price, c_sum / c_n / 100 AS ma20, v_sum / v_n / 100 AS vma20,
       (c / c_old - 1) * 100 AS momentum_pct
FROM {{breakout_bars}}
