"""Fallback source: CSV files with per-file headers.

Spark's CSV reader applies one header to a whole directory, so files are instead read as text into
*lines* (`line_seq`, `file_name`, `header_line`, `data_line`), each parsed using its own header.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from barmill.functions import parsing, symbols
from barmill.functions.exact import round_half_even
from barmill.functions.formulas import (
    all_of,
    with_expr_columns,
    literal,
    aliased_columns,
)
from barmill.operators.keyed import broadcast_if_small
from barmill.operators.listings import with_symbol
from barmill.operators.ranking import top_n_per_group
from barmill.runtime import materialize_with_metrics
from barmill.sources.tables import (
    BAR_KEY,
    NUMERIC_COLUMNS,
    PRICE_COLUMNS,
    STORED_DECIMALS,
)

REQUIRED_COLUMNS = ("tradedate", "symbol", "high", "low", "open", "close")
REJECTION_REASONS = ("missing_column", "extra_fields", "bad_key", "bad_price")
LINES_PER_CHUNK = 1_000_000

# Matches a field and its trailing comma; commas inside double quotes are part of the field.
_FIELD_PATTERN = literal(r'((?:"[^"]*+"|[^",]++)*+),')
_QUOTED_PATTERN = literal(r'(?s)\A"(.*)"\z')
_PADDING_PATTERN = literal(r'["\s]')
_SPLIT_FIELDS_EXPR = f"""IF(contains(data_line, '"'),
    transform(regexp_extract_all(data_line || ',', {_FIELD_PATTERN}),
              field -> replace(regexp_replace(field, {_QUOTED_PATTERN}, '$1'), '""', '"')),
    split(data_line, ','))"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines, replacing the raw header and data with a `verdict` and a typed bar.

    The bar columns are null unless the verdict is "ok".
    """
    field_exprs = {name: _field_expr(name) for name in NUMERIC_COLUMNS}
    for name, default in {
        "adjclose": _field_expr("close"),
        "volume": "'0'",
        "amount": "'0'",
    }.items():
        field_exprs[name] = (
            f"IF({_in_header_expr(name)}, {field_exprs[name]}, {default})"
        )
    # Parsing each numeric column separately would generate a method too large for the JVM to compile.
    parsed = with_expr_columns(
        with_expr_columns(lines, fields=_SPLIT_FIELDS_EXPR),
        numbers=f"transform(array({', '.join(field_exprs.values())}), text -> {parsing.number('text')})",
        day=_field_expr("tradedate"),
        symbol=_field_expr("symbol"),
        complete=all_of(map(_in_header_expr, REQUIRED_COLUMNS)),
        overlong="size(fields) > size(split(header_line, ','))",
    )
    validated = with_expr_columns(
        with_expr_columns(parsed, tradedate=parsing.iso_date("day")),
        verdict=f"""CASE
            WHEN NOT complete THEN 'missing_column'
            WHEN overlong THEN 'extra_fields'
            WHEN tradedate IS NULL OR NOT {symbols.is_not_blank("symbol")} THEN 'bad_key'
            WHEN NOT {all_of(f"{_number_expr(price)} IS NOT NULL" for price in PRICE_COLUMNS)} THEN 'bad_price'
            ELSE 'ok' END""",
    )
    bar_exprs = {
        **{name: name for name in BAR_KEY},
        **{
            name: round_half_even(_number_expr(name), STORED_DECIMALS[name])
            for name in NUMERIC_COLUMNS
        },
    }
    return with_symbol(validated, "symbol").select(
        *(name for name in lines.columns if name not in ("header_line", "data_line")),
        "verdict",
        *aliased_columns(
            **{
                name: f"IF(verdict = 'ok', {expr}, NULL)"
                for name, expr in bar_exprs.items()
            }
        ),
    )


def get_latest_bars(parsed: DataFrame) -> DataFrame:
    """Return the latest valid row per bar key, falling back to file name order without `line_seq`."""
    order_columns = ("line_seq", "file_name", "block", "position")
    latest_first = [f"{name} DESC" for name in order_columns if name in parsed.columns]
    latest_bars = top_n_per_group(
        parsed.where("verdict = 'ok'"), BAR_KEY, latest_first, 1, "recency"
    )
    return latest_bars.select(*BAR_KEY, *NUMERIC_COLUMNS, "file_name", "line_seq")


def read_text(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Recursively read text lines with their file path and block offset. Large files are split."""
    return (
        reader.option("recursiveFileLookup", True)
        .text(input_dir)
        .selectExpr(
            "value",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
        )
    )


def pair_lines_with_header(raw_lines: DataFrame) -> DataFrame:
    """Join each line from `read_text` to its file's header. Only the first line counts as a header.

    A leading `line_seq` column orders lines across files, and chunks under a `file_name=...`
    partition are treated as one file. This matches the output of `write_files`.
    """
    indexed_lines = with_expr_columns(
        raw_lines, position="monotonically_increasing_id()"
    )
    first_line_aggs = aliased_columns(
        first_line="min_by(value, position)", first_position="min(position)"
    )
    first_lines = indexed_lines.where("block = 0").groupBy("path").agg(*first_line_aggs)
    parsed_headers = with_expr_columns(
        with_expr_columns(first_lines, numbered="startswith(first_line, 'line_seq,')"),
        header_line=f"lower(regexp_replace({_strip_line_number('first_line')}, {_PADDING_PATTERN}, ''))",
        file_name=_decode_file_name("path"),
    )
    headers, metrics = materialize_with_metrics(parsed_headers, n_files="count(*)")
    lines = indexed_lines.join(broadcast_if_small(headers, metrics["n_files"]), "path")
    return lines.where("position != first_position").select(
        *aliased_columns(
            line_seq="IF(numbered, try_cast(substring_index(value, ',', 1) AS BIGINT), NULL)",
            data_line=_strip_line_number("value"),
        ),
        "header_line",
        "file_name",
        "block",
        "position",
    )


def write_files(lines: DataFrame, output_dir: str, *partition_by: str) -> None:
    """Write lines as CSV files, partitioned by the `partition_by` columns, file name and chunk.

    Large files are split into chunks that each repeat the header, so multiple tasks can write them.
    """
    partition_columns = [*partition_by, "file_name", "chunk"]
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_columns)} ORDER BY line_seq)"
    header_expr = (
        f"IF({row_number_expr} = 1, concat('line_seq,', header_line, '\\n'), '')"
    )
    chunked = with_expr_columns(lines, chunk=f"line_seq DIV {LINES_PER_CHUNK}")
    formatted = with_expr_columns(
        chunked, value=f"concat({header_expr}, line_seq, ',', data_line)"
    )
    # Sort explicitly to keep the header first; the writer may sort by partition columns only.
    sorted_lines = formatted.sortWithinPartitions(
        *partition_columns, "line_seq"
    ).select(*partition_columns, "value")
    sorted_lines.write.partitionBy(*partition_columns).text(output_dir)


def _in_header_expr(name: str) -> str:
    return f"find_in_set('{name}', header_line) > 0"


def _field_expr(name: str) -> str:
    return f"get(fields, find_in_set('{name}', header_line) - 1)"


def _number_expr(name: str) -> str:
    return f"numbers[{NUMERIC_COLUMNS.index(name)}]"


def _strip_line_number(line: str) -> str:
    return f"IF(numbered, substring({line}, instr({line}, ',') + 1), {line})"


def _decode_file_name(path: str) -> str:
    """Build a SQL expression that extracts and URL-decodes the file name from a path.

    Partition values are decoded twice: paths are URIs, and Spark also escapes the directory name.
    """

    def url_decode(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    partition_value = url_decode(
        url_decode(f"regexp_extract({path}, '/file_name=([^/]+)/')")
    )
    basename = url_decode(f"substring_index({path}, '/', -1)")
    return f"IF(contains({path}, '/file_name='), {partition_value}, {basename})"
