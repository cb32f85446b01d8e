SELECT tradedate, (row_number() OVER (ORDER BY tradedate))::INT AS ordinal,
       (row_number() OVER (ORDER BY tradedate DESC) - 1)::INT AS dates_after,
       lag(tradedate) OVER (ORDER BY tradedate) AS previous_date, isodow(tradedate) <= 5 AS is_weekday,
       tradedate IN (FROM trade_calendar) AS in_calendar, n_symbols
FROM (SELECT tradedate, count(*) AS n_symbols FROM stock_prices GROUP BY 1)
