WITH settings AS (
    SELECT 0.5::DOUBLE AS alpha, 2::DOUBLE AS beta, 2 AS valid_days, 200 AS max_hold_days,
           true AS extra_exits)
SELECT * EXCLUDE (alpha, beta, valid_days, max_hold_days, extra_exits) FROM {{setting_trades}}
