-- Part: the forward-adjusted bars in whole cents, with their age in calendar days.
SELECT symbol, tradedate, volume, (SELECT max(tradedate) FROM stock_prices) - tradedate AS age,
       round(qfq_open * 100)::HUGEINT AS o, round(qfq_high * 100)::HUGEINT AS h,
       round(qfq_low * 100)::HUGEINT AS l, round(qfq_close * 100)::HUGEINT AS c,
       round(hfq_close * 100)::HUGEINT AS hfq
FROM {{rebuild_adjusted_cache}}
WHERE qfq_close IS NOT NULL
