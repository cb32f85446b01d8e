-- A signal has 34 bars within 60 days, so the 120-day limit never shortens a frame.
WITH candles AS (SELECT *, raw_close AS quote FROM {{adjusted_cents}})
SELECT * RENAME (tradedate AS signal_date, close AS signal_close) FROM {{scored_signals}}
