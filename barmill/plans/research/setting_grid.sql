-- Part: the 72 settings of the sweep.
SELECT [0.25, 0.5, 1.0][n % 3 + 1]::DOUBLE AS alpha, (n // 3 % 3 + 1)::DOUBLE AS beta,
       [2, 5][n // 9 % 2 + 1] AS valid_days, [10, 200][n // 18 % 2 + 1] AS max_hold_days,
       n < 36 AS extra_exits
FROM range(72) numbers(n)
