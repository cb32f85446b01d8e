WITH spellings AS (SELECT symbol AS spelling FROM pending_orders)
SELECT account_id, o.symbol, signal_date,
       (row_number() OVER (PARTITION BY account_id ORDER BY signal_date DESC, o.symbol))::INT AS line_no,
       coalesce(board, 'other') AS board, if(coalesce(trade_type, 0) = 0, 'buy', 'sell') AS side,
       planned_buy_price, coalesce(signal_close, planned_buy_price) AS reference_close,
       if(reference_close = 0, 0, (planned_buy_price - reference_close) / reference_close * 100)
           AS discount_pct
FROM pending_orders o LEFT JOIN {{parsed_spellings}} ON spelling = o.symbol
WHERE status = 0
