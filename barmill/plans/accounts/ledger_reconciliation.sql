SELECT account_id, symbol, coalesce(balance, 0)::BIGINT AS ledger_shares, coalesce(shares, 0) AS held_shares,
       held_shares - ledger_shares AS difference,
       CASE WHEN balance IS NULL THEN 'no_trades' WHEN shares IS NULL THEN 'not_held'
            ELSE 'shares_differ' END AS finding
FROM (SELECT account_id, symbol, sum(coalesce(shares, 0) * if(trade_type = 0, 1, -1)) AS balance
      FROM (SELECT DISTINCT * FROM trade_history) GROUP BY ALL)
FULL JOIN virtual_portfolio USING (account_id, symbol)
WHERE difference <> 0
