"""Schema definitions for the input tables and storage layers."""

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_COLUMNS = ("ticker", "date", *PRICE_COLUMNS, "volume")

# The twenty features of the feature store, in column order.
FEATURE_COLUMNS = (
    "log_ret",
    "simple_ret",
    "vol_20d",
    "vol_60d",
    "vol_252d",
    "sma_20d",
    "sma_20d_ratio",
    "sma_50d",
    "sma_50d_ratio",
    "sma_200d",
    "sma_200d_ratio",
    "mom_63d",
    "mom_126d",
    "mom_252d",
    "rsi_14",
    "bb_upper",
    "bb_lower",
    "bb_pct",
    "mom_252d_rank",
    "bb_pct_rank",
)

# Implied volatility, ten-year yield, policy rate, consumer prices and unemployment.
MACRO_SERIES = ("VIXCLS", "DGS10", "FEDFUNDS", "CPIAUCSL", "UNRATE")


def double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


_QUOTE_FIELDS_DDL = double_columns_ddl(*PRICE_COLUMNS, "volume")

BARS = f"ticker string, date date, {double_columns_ddl(*PRICE_COLUMNS)}, volume bigint"
FEATURES = f"{BARS}, {double_columns_ddl(*FEATURE_COLUMNS)}, year int"
PRICE_VERSIONS = (
    f"ticker string, date date, version int, {double_columns_ddl(*PRICE_COLUMNS)}, volume bigint, batch_id bigint, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)
UNIVERSE = "ticker string, sector string"
CONSTITUENTS = (
    "row_no bigint, symbol string, company string, sector string, notes string"
)
VENDOR_BARS = (
    "row_id bigint, batch_id bigint, fetched_at timestamp_ntz, ticker string, vendor_columns string, "
    f"bar_ts timestamp_ntz, {_QUOTE_FIELDS_DDL}"
)
BATCH_FRAMES = f"batch_id bigint, bar_ts timestamp_ntz, requested array<string>, quotes array<struct<ticker string, {_QUOTE_FIELDS_DDL}>>"
TEXT_LINES = "line_no bigint, line string"
MACRO_OBSERVATIONS = "obs_id bigint, series string, date date, value double"
MACRO_DAYS = (
    f"date date, {double_columns_ddl(*(name.lower() for name in MACRO_SERIES))}"
)
SIGNAL_SCORES = "ticker string, date date, score double"
TARGET_WEIGHTS = (
    "row_id bigint, portfolio_id bigint, date date, ticker string, weight double"
)
TRIAL_RETURNS = "study_id bigint, trial string, date date, ret double"
SWEEP_CONFIGS = (
    "config_id string, strategy string, side string, lookback_col string, top_pct double, rebalance_days int, "
    "z_col string, entry_z double, exit_z double, max_holding_days int"
)
COST_REGIMES = "regime string, cost_bps double, borrow_bps double, tax_rate double"
