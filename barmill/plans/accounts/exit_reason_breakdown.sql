SELECT date_trunc('month', trade_date)::DATE AS month_start, reason_bit, count(*) AS n_sales,
       count(DISTINCT account_id) AS n_accounts, count(*) FILTER (pnl_pct > 0) AS n_wins,
       avg(pnl_pct) AS avg_pnl_pct, sum(coalesce(fee, 0)) AS total_fee
FROM (
    SELECT *, unnest(if(bits = [], [0], bits)) AS reason_bit
    FROM (SELECT DISTINCT *, list_filter([1, 2, 4, 8, 16, 32], lambda b: (reason & b) > 0) AS bits
          FROM trade_history WHERE trade_type = 1 AND trade_date IS NOT NULL))
GROUP BY ALL
