-- Part: the code and board of every stored symbol.
WITH spellings AS (SELECT symbol AS spelling FROM stock_prices)
SELECT spelling AS symbol, code, board FROM {{parsed_spellings}}
