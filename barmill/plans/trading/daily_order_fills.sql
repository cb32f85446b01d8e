WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY signal_date, symbol) AS place
    FROM {{budgeted_orders}}),
served(account_id, place, outcome, shares, fee_cents, cash, capacity, bought) AS (
    SELECT account_id, 0::BIGINT, '', 0::HUGEINT, 0::HUGEINT, opening_cash, opening_capacity, []::TEXT[]
    FROM queue WHERE place = 1
    UNION ALL
    SELECT account_id, place, result, size, charge, cash - 100 * (gross + charge), capacity - 100 * gross,
           if(result = 'filled', list_append(bought, symbol), bought)
    FROM (
        SELECT *, list_reduce([gross, 2000], lambda n, d: {{quotient_half_even}}) AS charge
        FROM (
            SELECT q.account_id, q.place, symbol, cash, capacity, bought,
                   least(budget_num, capacity * budget_den) AS target,
                   greatest(least(target, cash * budget_den), 0) // (lot_cost * budget_den) AS lots,
                   CASE WHEN NOT can_buy THEN 'paused' WHEN verdict = 'expired' THEN 'expired'
                        WHEN verdict = 'skip_dup' OR symbol IN bought THEN 'skip_dup'
                        WHEN verdict = 'skip_no_data' THEN 'skip_no_data'
                        WHEN n_holdings + len(bought) >= 5 THEN 'skip_capacity'
                        WHEN 2 * cash * budget_den < target THEN 'skip_cash'
                        WHEN verdict = 'skip_no_touch' THEN 'skip_no_touch'
                        WHEN lot_cost * budget_den > target THEN 'skip_capacity'
                        WHEN lots = 0 THEN 'expired_cash' ELSE 'filled' END AS result,
                   if(result = 'filled', 100 * lots, 0) AS size, coalesce(size * price_cents, 0) AS gross
            FROM served s JOIN queue q ON q.account_id = s.account_id AND q.place = s.place + 1)))
SELECT account_id, symbol, signal_date, outcome, if(outcome = 'filled', fill_price, NULL) AS fill_price,
       nullif(shares, 0)::BIGINT AS shares, if(outcome = 'filled', fee_cents / 100, NULL) AS fee,
       cash / 10000 AS cash_after,
       CASE WHEN bool_or(outcome = 'filled') OVER (PARTITION BY account_id, symbol) THEN 1
            WHEN outcome LIKE 'expired%' THEN 2 ELSE 0 END AS new_status
FROM queue JOIN served USING (account_id, place)
