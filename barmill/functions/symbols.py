"""Parse an instrument's market, code and board from any of the source symbol formats."""

from barmill.functions.formulas import literal

MARKETS = "('SH', 'SZ', 'BJ')"
GROWTH_BOARD_PREFIXES = "('300', '301', '688')"

_WHITESPACE = literal(" \t\n\r\f\v\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}")


def is_not_blank(raw_symbol: str) -> str:
    """Return true unless the symbol is null or blank."""
    return f"coalesce(btrim({raw_symbol}, {_WHITESPACE}) != '', false)"


def tidy(raw_symbol: str) -> str:
    """Trim and uppercase the symbol, as the other expressions in this module expect."""
    return f"upper(btrim({raw_symbol}, {_WHITESPACE}))"


def market(symbol: str) -> str:
    """Extract the market (SH, SZ or BJ), or "" if the symbol has no known market."""
    return _match_symbol_format(
        symbol, f"left({symbol}, 2)", f"right({symbol}, 2)", f"left({symbol}, 2)", "''"
    )


def code(symbol: str) -> str:
    """Strip the market from the symbol. An unknown market is kept, separated by a dot."""
    return _match_symbol_format(
        symbol,
        f"substring({symbol}, 4)",
        f"substring_index({symbol}, '.', 1)",
        f"substring({symbol}, 3)",
        f"regexp_replace({symbol}, '^([A-Z]{{2}})([0-9]{{6,}})$', '$1.$2')",
    )


def canonical_symbol(market: str, code: str) -> str:
    """Build the symbol in its storage format, e.g. `600000.SH`."""
    return f"IF({market} = '', {code}, concat({code}, '.', {market}))"


def board(market: str, code: str) -> str:
    """Derive the listing board from the market and the code prefix."""
    return f"""CASE
        WHEN {market} = 'SH' THEN IF({code} LIKE '688%', 'star', 'sh_main')
        WHEN {market} = 'SZ' AND {code} LIKE '300%' THEN 'growth'
        WHEN {market} = 'SZ' THEN IF({code} LIKE '002%', 'sme', 'sz_main')
        WHEN {market} = 'BJ' OR {code} LIKE '920%' THEN 'bj'
        ELSE 'other' END"""


def is_growth_board(symbol: str) -> str:
    """Return true for canonical growth-board symbols, which conservative strategies exclude."""
    return f"(left({symbol}, 3) IN {GROWTH_BOARD_PREFIXES})"


def _match_symbol_format(
    symbol: str, if_dot_prefix: str, if_dot_suffix: str, if_prefix: str, default: str
) -> str:
    """Select an expression by symbol format: `SH.600000`, `600000.SH`, `SH600000` or other."""
    starts_with_market = f"left({symbol}, 2) IN {MARKETS}"
    dot_pos = f"instr({symbol}, '.')"
    return f"""CASE
        WHEN {dot_pos} = 3 AND {starts_with_market} THEN {if_dot_prefix}
        WHEN {dot_pos} > 0 AND substring({symbol}, {dot_pos} + 1) IN {MARKETS} THEN {if_dot_suffix}
        WHEN {starts_with_market} THEN {if_prefix}
        ELSE {default} END"""
