-- Each step is its own statement, run on stand-ins for the tables that the steps before have changed.
WITH upgraded AS MATERIALIZED {{upgrade_strategy_tables}},
sales AS MATERIALIZED (WITH account_state AS (FROM upgraded) FROM {{daily_exit_run}}),
kept AS MATERIALIZED (FROM virtual_portfolio ANTI JOIN sales USING (account_id, symbol)),
credited AS MATERIALIZED (
    SELECT * REPLACE (coalesce((SELECT min(cash_after) FROM sales s WHERE s.account_id = a.account_id),
                               available_cash) AS available_cash)
    FROM upgraded a),
outcomes AS MATERIALIZED (
    WITH account_state AS (FROM credited), virtual_portfolio AS (FROM kept) FROM {{daily_order_fills}}),
debited AS MATERIALIZED (
    SELECT * REPLACE (coalesce((SELECT min(cash_after) FROM outcomes o WHERE o.account_id = a.account_id),
                               available_cash) AS available_cash)
    FROM credited a),
owned AS MATERIALIZED (
    FROM kept UNION ALL BY NAME
    SELECT account_id, symbol, fill_price AS buy_price, shares FROM outcomes WHERE outcome = 'filled'),
settled AS MATERIALIZED (
    SELECT p.* REPLACE (coalesce(new_status, status) AS status)
    FROM pending_orders p LEFT JOIN outcomes USING (account_id, symbol, signal_date)),
closed AS (
    WITH account_state AS (FROM debited), virtual_portfolio AS (FROM owned), pending_orders AS (FROM settled)
    SELECT * FROM {{daily_account_close}}
    LEFT JOIN (SELECT account_id, count(*) AS held FROM {{portfolio_valuation}} GROUP BY 1) USING (account_id)
    LEFT JOIN (SELECT account_id, count(*) AS waiting FROM {{daily_order_book_update}} WHERE status = 0
               GROUP BY 1) USING (account_id))
SELECT account_id, nav_date AS run_date, coalesce(sold, 0) AS n_sold, coalesce(bought, 0) AS n_bought,
       coalesce(held, 0) AS n_holdings, coalesce(waiting, 0) AS n_pending,
       n_sold + n_bought + coalesce(recorded, 0) AS n_trades, available_cash, total_assets, daily_pnl
FROM closed
LEFT JOIN (SELECT account_id, count(*) AS sold FROM sales GROUP BY 1) USING (account_id)
LEFT JOIN (SELECT account_id, count(shares) AS bought FROM outcomes GROUP BY 1) USING (account_id)
LEFT JOIN (SELECT account_id, trade_date AS nav_date, count(*) AS recorded FROM trade_history GROUP BY ALL)
    USING (account_id, nav_date)
