WITH today AS (FROM stock_prices WHERE tradedate = (SELECT max(tradedate) FROM stock_prices)),
held AS (
    SELECT account_id, total_assets, count(symbol) AS n_holdings,
           coalesce(sum(shares * close::DECIMAL(18, 2)), 0) AS invested,
           (SELECT coalesce(arg_max(position_ratio, tradedate), 1) FROM {{market_regime}}) AS ratio
    FROM account_state LEFT JOIN virtual_portfolio USING (account_id) LEFT JOIN today USING (symbol)
    GROUP BY account_id, total_assets)
SELECT account_id, n_holdings, invested::DOUBLE AS holdings_value, ratio AS position_ratio,
       (total_assets::DECIMAL(30, 2) * ratio::DECIMAL(2, 1) - invested)::DOUBLE AS capacity,
       least(50000, total_assets / 5) AS base_budget, capacity > 0 AS can_buy
FROM held
