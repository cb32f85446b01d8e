WITH spellings AS (SELECT code AS spelling FROM security_master WHERE sec_type = '1' AND status = '1')
SELECT spelling AS code, symbol, board,
       (SELECT count(*) FROM fetched_bars f WHERE f.code = spelling) AS n_fetched
FROM {{parsed_spellings}}
