-- Part: the text x as a finite number, or null.
CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END
