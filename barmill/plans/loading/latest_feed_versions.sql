-- Part: the last usable version of each feed bar, with its ingest_seq.
SELECT * EXCLUDE (received_at) FROM {{usable_feed_rows}}
QUALIFY row_number() OVER (PARTITION BY symbol, tradedate ORDER BY ingest_seq DESC) = 1
