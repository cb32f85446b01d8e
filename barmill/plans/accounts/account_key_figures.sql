WITH closing AS MATERIALIZED (
    SELECT c.*, init_capital,
           (SELECT count(*) FROM {{portfolio_valuation}} v WHERE v.account_id = c.account_id) AS n_holdings
    FROM {{daily_account_close}} c JOIN account_state USING (account_id)),
extended AS MATERIALIZED (
    FROM account_history ANTI JOIN closing USING (account_id, nav_date)
    UNION ALL BY NAME FROM closing WHERE nav_date IS NOT NULL)
SELECT * EXCLUDE (init_capital)
FROM closing
JOIN (WITH account_state AS (SELECT account_id, init_capital, total_assets FROM closing),
           account_history AS (SELECT account_id, nav_date, total_assets, daily_ret FROM extended)
      FROM {{account_performance}}) USING (account_id)
