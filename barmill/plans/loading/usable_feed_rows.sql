-- Part: every usable delivery of a feed bar, rounded and once.
WITH versions AS (
    SELECT symbol, bar_time::DATE AS tradedate, ingest_seq, received_at,
           list_transform([high, low, open, close, adjclose, volume, amount],
                          lambda x: if(isfinite(x), x::DOUBLE, NULL)) AS v,
           list_transform(v, lambda x: round_even(x * 100, 0) / 100) AS r
    FROM feature_bars JOIN {{symbol_directory}} USING (instrument)
    WHERE bar_time IS NOT NULL)
SELECT DISTINCT symbol, tradedate, r[1] AS high, r[2] AS low, r[3] AS open, r[4] AS close,
       r[5] AS adjclose, round_even(v[6], 0) AS volume, r[7] AS amount, ingest_seq, received_at
FROM versions
WHERE v[1] > 0 AND v[2] > 0 AND v[3] > 0 AND v[4] > 0 AND v[5] > 0
