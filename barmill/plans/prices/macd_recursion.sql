-- Part: the state of the MACD recursion after the list of prices called series.
list_reduce(
    list_transform(series, lambda x: {
        fast: x::DOUBLE, slow: x::DOUBLE, signal: 0::DOUBLE, macd: 0::DOUBLE, hist: 0::DOUBLE,
        macd_1: NULL::DOUBLE, hist_1: NULL::DOUBLE, hist_2: NULL::DOUBLE}),
    lambda s, x: list_transform(
        [{fast: s.fast + (x.fast - s.fast) * 2 / 13, slow: s.slow + (x.slow - s.slow) * 2 / 27}],
        lambda e: {
            fast: e.fast, slow: e.slow, signal: s.signal + (e.fast - e.slow - s.signal) / 5,
            macd: e.fast - e.slow, hist: (e.fast - e.slow - s.signal) * 4 / 5,
            macd_1: s.macd, hist_1: s.hist, hist_2: s.hist_1})[1])
