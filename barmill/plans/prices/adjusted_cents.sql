-- Part: back-adjusted bars in whole cents; the ratio is num / den.
SELECT symbol, tradedate, num, den, raw[1] AS raw_open, raw[3] AS raw_low, raw[4] AS raw_close,
       adjusted[1] AS o, adjusted[2] AS h, adjusted[3] AS l, adjusted[4] AS c, volume, amount
FROM (
    SELECT *, list_transform(raw, lambda p:
                  list_reduce([p * num, den], lambda n, d: {{quotient_half_away}})) AS adjusted
    FROM (
        SELECT *, list_transform([open, high, low, close], lambda p: round(p * 100)::HUGEINT) AS raw,
               if(adjclose IS NULL OR close = 0, 1, round(adjclose * 100))::HUGEINT AS num,
               if(adjclose IS NULL OR close = 0, 1, round(close * 100))::HUGEINT AS den
        FROM stock_prices))
