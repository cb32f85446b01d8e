WITH starts AS (
    SELECT *, [high, low, open, close, adjclose, volume, amount] AS numbers FROM {{usable_feed_rows}}
    QUALIFY numbers IS DISTINCT FROM
            lag(numbers) OVER (PARTITION BY symbol, tradedate ORDER BY ingest_seq))
SELECT symbol, tradedate, (row_number() OVER in_order)::INT AS version_no, ingest_seq,
       received_at AS valid_from, lead(received_at) OVER in_order AS valid_to,
       high, low, open, close, adjclose, volume, amount
FROM starts
WINDOW in_order AS (PARTITION BY symbol, tradedate ORDER BY ingest_seq)
