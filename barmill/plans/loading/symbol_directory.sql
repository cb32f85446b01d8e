WITH spellings AS (SELECT instrument AS spelling, count(*) AS n_rows FROM feature_bars GROUP BY 1)
SELECT spelling AS instrument, symbol, market, code, board,
       regexp_matches(symbol, '^(300|301|688)') AS growth_filtered, n_rows
FROM spellings JOIN {{parsed_spellings}} USING (spelling)
