WITH figures AS (
    SELECT account_id, available_cash, round(100 * coalesce(invested, 0))::HUGEINT AS held,
           round(100 * available_cash)::HUGEINT + held AS total,
           round(100 * coalesce(earlier, init_capital))::HUGEINT AS before
    FROM account_state
    LEFT JOIN (SELECT account_id, sum(market_value) AS invested FROM {{portfolio_valuation}} GROUP BY 1)
        USING (account_id)
    LEFT JOIN (SELECT account_id, arg_max(total_assets, nav_date) AS earlier FROM account_history
               WHERE nav_date < (SELECT max(tradedate) FROM stock_prices) GROUP BY 1) USING (account_id))
SELECT account_id, (SELECT max(tradedate) FROM stock_prices) AS nav_date, total / 100 AS total_assets,
       available_cash, held / 100 AS market_value, (total - before) / 100 AS daily_pnl,
       list_reduce(if(before > 0, [(total - before) * 10000, before], [0, 1]),
                   lambda n, d: {{quotient_half_even}}) / 10000 AS daily_ret,
       if(total > 0, 100 * held / total, 0) AS position_pct,
       if(total > 0, 100 * (total - held) / total, 100) AS cash_pct
FROM figures
