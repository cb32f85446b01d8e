"""Schemas for the source tables and the tables maintained by jobs."""

from pyspark.sql import DataFrame, SparkSession

BAR_KEY = ["symbol", "tradedate"]
HISTORY_KEY = ["account_id", "nav_date"]
HOLDING_KEY = ["account_id", "symbol"]
ORDER_KEY = ["account_id", "symbol", "signal_date"]

PRICE_COLUMNS = ("high", "low", "open", "close", "adjclose")
NUMERIC_COLUMNS = (
    *PRICE_COLUMNS,
    "volume",
    "amount",
)  # volume in lots, amount in thousands of currency
STORED_DECIMALS = {name: 0 if name == "volume" else 2 for name in NUMERIC_COLUMNS}

BARS = "stock_prices"
FACTORS = "adjustment_factors"
FEED = "feature_bars"
CSV_LINES = "csv_lines"
LEGACY_BARS = "legacy_prices"
CALENDAR = "trade_calendar"
MASTER = "security_master"
FETCHED = "fetched_bars"
FETCHED_SERIES = {"qfq": "fetched_qfq", "hfq": "fetched_hfq"}
ACCOUNTS = "account_state"
HOLDINGS = "virtual_portfolio"
ORDERS = "pending_orders"
TRADES = "trade_history"
HISTORY = "account_history"
BOOK_SUMMARY = "book_summary"
REPLAYED_DAYS = "replayed_days"
LOADED_FILES = "loaded_files"
ORDER_EVENTS = "order_events"
WAITING_ORDERS = "waiting_orders"
EARLY_BARS = "early_bars"
MATCHED_DATES = "matched_dates"
RECENT_CLOSES = "recent_closes"
BREAKOUT_ALERTS = "breakout_alerts"
STOP_ALERTS = "stop_alerts"
DRAWDOWNS = "account_drawdowns"
STREAMED_CLOSES = "streamed_closes"
SIGNAL_HISTORY = "signal_history"
SIGNAL_CHANGES = "signal_changes"
BAR_CHECKSUMS = "screened_bar_checksums"
BAR_PROFILES = "bar_profiles"
STORED_SYMBOLS = "stored_symbols"
BAR_CHANGES = "bar_changes"
BAR_VERSIONS = "bar_versions"
SYNCED_MONTHS = "synced_months"

# Warehouse tables partitioned by month, mapped to the date column that determines the partition.
DATE_COLUMN_BY_TABLE = {
    BARS: "tradedate",
    FACTORS: "tradedate",
    EARLY_BARS: "tradedate",
    BAR_VERSIONS: "tradedate",
    ORDERS: "signal_date",
    TRADES: "trade_date",
    HISTORY: "nav_date",
    DRAWDOWNS: "last_date",
    SIGNAL_HISTORY: "signal_date",
    BAR_CHECKSUMS: "month_start",
    **dict.fromkeys(FETCHED_SERIES.values(), "bar_date"),
}


def _numeric_columns_ddl(sql_type: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name in NUMERIC_COLUMNS)


SCHEMAS = {
    # The last three columns track each bar's lineage; they are null for older bars.
    BARS: f"""symbol STRING, tradedate DATE, {_numeric_columns_ddl("DOUBLE")},
              ingest_seq BIGINT, file_name STRING, line_seq BIGINT""",
    FACTORS: "symbol STRING, tradedate DATE, hfq_factor DOUBLE, origin STRING",
    FEED: f"""ingest_seq BIGINT, received_at TIMESTAMP_NTZ, bar_time TIMESTAMP_NTZ,
              instrument STRING, {_numeric_columns_ddl("FLOAT")}""",
    CSV_LINES: "line_seq BIGINT, file_name STRING, header_line STRING, data_line STRING",
    LEGACY_BARS: f"tradedate TIMESTAMP_NTZ, symbol STRING, {_numeric_columns_ddl('DOUBLE')}",
    CALENDAR: "cal_date DATE",
    MASTER: """code STRING, code_name STRING, ipo_date STRING, out_date STRING,
               sec_type STRING, status STRING""",
    FETCHED: """fetch_seq BIGINT, code STRING, adjust_flag STRING, bar_date STRING, open STRING,
                high STRING, low STRING, close STRING, volume STRING, amount STRING""",
    **dict.fromkeys(
        FETCHED_SERIES.values(),
        """code STRING, bar_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE,
           volume DOUBLE, amount DOUBLE, loaded_on DATE""",
    ),
    ACCOUNTS: """account_id BIGINT, init_capital DOUBLE, total_assets DOUBLE,
                 available_cash DOUBLE, updated_at DATE""",
    HOLDINGS: """account_id BIGINT, symbol STRING, buy_date DATE, buy_price DOUBLE,
                 buy_price_hfq DOUBLE, shares BIGINT, atr_pct_buy DOUBLE""",
    ORDERS: """account_id BIGINT, symbol STRING, signal_date DATE, planned_buy_price DOUBLE,
               signal_close DOUBLE, trade_type INT, status INT, signal_strength DOUBLE,
               atr_pct DOUBLE""",
    TRADES: """account_id BIGINT, symbol STRING, trade_type INT, signal_date DATE, trade_date DATE,
               price DOUBLE, shares BIGINT, reason INT, pnl_pct DOUBLE, fee DOUBLE""",
    HISTORY: """account_id BIGINT, nav_date DATE, total_assets DOUBLE, available_cash DOUBLE,
                daily_pnl DOUBLE, daily_ret DOUBLE, market_value DOUBLE""",
    REPLAYED_DAYS: """account_id BIGINT, run_date DATE, n_sold BIGINT, n_bought BIGINT,
                      n_holdings BIGINT, n_pending BIGINT, n_trades BIGINT, available_cash DOUBLE,
                      market_value DOUBLE, total_assets DOUBLE, daily_pnl DOUBLE,
                      daily_ret DOUBLE""",
    LOADED_FILES: """file_name STRING, n_ok BIGINT, n_rejected BIGINT, first_date DATE,
                     last_date DATE""",
    ORDER_EVENTS: """account_id BIGINT, symbol STRING, signal_date DATE, outcome STRING,
                     event_date DATE, fill_price DOUBLE""",
    WAITING_ORDERS: """account_id BIGINT, symbol STRING, signal_date DATE, planned_buy_price DOUBLE,
                       signal_close DOUBLE, signal_strength DOUBLE""",
    EARLY_BARS: "symbol STRING, tradedate DATE, open DOUBLE, low DOUBLE",
    MATCHED_DATES: "tradedate DATE, signal_date DATE",
    RECENT_CLOSES: "symbol STRING, tradedate DATE, close DOUBLE, volume DOUBLE, amount DOUBLE",
    BREAKOUT_ALERTS: """symbol STRING, tradedate DATE, price DOUBLE, ma20 DOUBLE, vma20 DOUBLE,
                        momentum_pct DOUBLE""",
    STOP_ALERTS: """account_id BIGINT, symbol STRING, alert_date DATE, price DOUBLE, pnl_pct DOUBLE,
                    stop_pct DOUBLE""",
    DRAWDOWNS: """account_id BIGINT, n_days BIGINT, last_date DATE, last_assets DOUBLE,
                  peak_assets DOUBLE, max_drawdown DOUBLE""",
    STREAMED_CLOSES: "account_id BIGINT, nav_date DATE, total_assets DOUBLE",
    SIGNAL_CHANGES: """symbol STRING, signal_date DATE, change_type STRING, old_buy_price DOUBLE,
                       old_score DOUBLE, old_strength DOUBLE, new_buy_price DOUBLE,
                       new_score DOUBLE, new_strength DOUBLE""",
    BAR_CHANGES: """source STRING, delivered_through DATE, month_start DATE, n_added BIGINT,
                    n_revised BIGINT, n_confirmed BIGINT""",
    BAR_VERSIONS: f"""symbol STRING, tradedate DATE, version_no INT, ingest_seq BIGINT,
                      valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, {_numeric_columns_ddl("DOUBLE")}""",
    SYNCED_MONTHS: """month INT, digest STRING, n_bars BIGINT, days INT, surplus BIGINT,
                      nearest_below DOUBLE, nearest_above DOUBLE""",
}


def table_path(data_dir: str, table: str) -> str:
    """Return a source table's Parquet path under `data_dir`, either a file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream Parquet files recursively from `inbox` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    return reader.parquet(inbox)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))").where(
        "false"
    )
