WITH spellings AS (SELECT symbol AS spelling FROM trade_history)
SELECT account_id, trade_date, t.symbol, coalesce(board, 'other') AS board,
       if(trade_type = 0, 'buy', 'sell') AS side, price,
       100 * list_reduce([coalesce(shares, 0), 100], lambda n, d: {{quotient_half_even}}) AS shown_shares,
       concat(
           array_to_string(list_filter(
               ['stop_loss', 'below_ma20', 'max_hold', 'below_mid_band', 'bear_pattern', 'macd_falling',
                'order_filled'], lambda name, i: (reason & (1 << (i - 1))) > 0), ' / '),
           if(fee > 0, printf(' (fee %.2f)', fee), '')) AS reason_text,
       coalesce(printf('%s%.1f%%', if(pnl_pct < 0, '-', '+'),
                       round_even(round(abs(pnl_pct) * 10, 8), 0) / 10), '') AS pnl_text
FROM trade_history t LEFT JOIN {{parsed_spellings}} ON spelling = t.symbol
WHERE trade_date IS NOT NULL
