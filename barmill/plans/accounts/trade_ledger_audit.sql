SELECT t.*, concat_ws(',',
           if(trade_date IS NULL OR shares IS NULL OR fee IS NULL, 'incomplete', NULL),
           if(NOT (shares > 0 AND shares % 100 = 0), 'odd_lot', NULL),
           if(trade_date IS NOT NULL AND tradedate IS NULL, 'no_bar', NULL),
           if(price NOT BETWEEN low AND high, 'off_range', NULL),
           if(shares > 100 * volume::DECIMAL(30, 6), 'over_volume', NULL),
           if(abs(fee::DECIMAL(18, 2) - shares::DECIMAL(20, 0) * price::DECIMAL(12, 2)
                                        * if(trade_type = 0, 0.0005, 0.001)) > 0.005,
              'wrong_fee', NULL)) AS faults
FROM (SELECT account_id, symbol, trade_type, signal_date, trade_date, price, shares, reason, pnl_pct,
             fee, count(*) AS n_copies
      FROM trade_history GROUP BY ALL) t
LEFT JOIN stock_prices b ON b.symbol = t.symbol AND tradedate = trade_date
WHERE faults != ''
