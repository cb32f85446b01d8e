FROM {{bar_version_history}}
WHERE valid_from <= TIMESTAMP '2025-06-20 12:00:00'
QUALIFY version_no = max(version_no) OVER (PARTITION BY symbol, tradedate)
