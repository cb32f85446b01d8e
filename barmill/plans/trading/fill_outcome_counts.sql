SELECT account_id, count(*) AS n_orders, count(*) FILTER (outcome = 'filled') AS filled,
       count(*) FILTER (outcome = 'expired') AS expired, count(*) FILTER (outcome = 'paused') AS paused,
       count(*) FILTER (outcome = 'skip_dup') AS skip_dup,
       count(*) FILTER (outcome = 'skip_no_data') AS skip_no_data,
       count(*) FILTER (outcome = 'skip_no_touch') AS skip_no_touch,
       count(*) FILTER (outcome = 'skip_capacity') AS skip_capacity,
       count(*) FILTER (outcome IN ('skip_cash', 'expired_cash')) AS skip_cash
FROM {{daily_order_fills}}
GROUP BY account_id
