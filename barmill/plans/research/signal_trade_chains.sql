WITH RECURSIVE trades AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY entry_date, signal_date) AS place
    FROM {{signal_outcomes}}),
linked AS MATERIALIZED (
    SELECT *, (SELECT min(place) FROM trades n WHERE n.symbol = t.symbol AND n.signal_date >= t.exit_date)
                  AS next_place
    FROM trades t),
chain AS (
    SELECT *, 1 AS trade_no, 1 + coalesce(net_return, 0) AS growth FROM linked WHERE place = 1
    UNION ALL
    SELECT n.*, trade_no + 1, growth * (1 + coalesce(n.net_return, 0))
    FROM chain c JOIN linked n ON n.symbol = c.symbol AND n.place = c.next_place)
SELECT symbol, trade_no, signal_date, entry_date, exit_date, net_return, growth FROM chain
