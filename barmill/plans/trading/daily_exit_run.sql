WITH today AS (FROM stock_prices WHERE tradedate = (SELECT max(tradedate) FROM stock_prices)),
sold AS (
    SELECT *, shares * round(100 * coalesce(close, last_close))::HUGEINT AS gross_cents
    FROM {{holding_exit_signals}} JOIN virtual_portfolio USING (account_id, symbol)
    JOIN account_state USING (account_id) LEFT JOIN today USING (symbol)
    WHERE reason > 0 AND account_id IN (
        SELECT account_id FROM account_history WHERE nav_date < (SELECT max(tradedate) FROM today))),
charged AS (
    SELECT *, list_reduce([gross_cents, 1000], lambda n, d: {{quotient_half_even}}) AS fee_cents FROM sold)
SELECT account_id, symbol, (SELECT max(tradedate) FROM today) AS trade_date, last_close AS price, shares,
       reason, round_even(round(pnl_pct * 100, 8), 0) / 100 AS pnl_pct, gross_cents / 100 AS gross,
       fee_cents / 100 AS fee, (gross_cents - fee_cents) / 100 AS net_cash,
       (round(available_cash * 100) + sum(gross_cents - fee_cents) OVER (PARTITION BY account_id)) / 100
           AS cash_after
FROM charged
