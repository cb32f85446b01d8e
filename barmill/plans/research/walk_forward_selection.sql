WITH settings AS {{setting_grid}},
results AS (
    SELECT quarter_start, alpha, beta, valid_days, max_hold_days, extra_exits,
           count(*) FILTER (exit_date < quarter_start) AS n_train,
           avg(net_return) FILTER (exit_date < quarter_start) AS train_return,
           count(*) FILTER (date_trunc('quarter', signal_date) = quarter_start) AS n_test,
           avg(net_return) FILTER (date_trunc('quarter', signal_date) = quarter_start) AS test_return
    FROM (SELECT *, unnest((SELECT list(DISTINCT date_trunc('quarter', tradedate)::DATE) FROM stock_prices))
                        AS quarter_start
          FROM {{setting_trades}} WHERE net_return IS NOT NULL)
    GROUP BY ALL)
FROM results WHERE n_train >= 20
QUALIFY row_number() OVER (
    PARTITION BY quarter_start
    ORDER BY round(train_return, 9) DESC, alpha, beta, valid_days, max_hold_days, extra_exits) = 1
