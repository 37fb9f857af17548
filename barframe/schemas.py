"""Explicit schemas for the stored tables. The library never infers a schema from text."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
UTC_TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_KEY_COLUMNS = ("ticker", "bar_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")

_BAR_VALUE_TYPES = {**dict.fromkeys(PRICE_COLUMNS, DOUBLE), "volume": LONG}

BARS_SCHEMA = build_schema(ticker=TEXT, bar_date=DATE, **_BAR_VALUE_TYPES)

BASKET_BARS_SCHEMA = build_schema(
    basket_id=LONG, ticker=TEXT, bar_date=DATE, **_BAR_VALUE_TYPES
)

PRICE_HISTORY_SCHEMA = build_schema(
    row_id=LONG, basket_id=LONG, ticker=TEXT, bar_date=DATE, **_BAR_VALUE_TYPES
)

PRICE_DELTA_SCHEMA = build_schema(
    delta_id=LONG,
    basket_id=LONG,
    fetched_at=UTC_TIME,
    ticker=TEXT,
    date_text=TEXT,
    **_BAR_VALUE_TYPES,
)

VENDOR_EXPORTS_SCHEMA = build_schema(
    export_id=LONG, file_name=TEXT, fetch_span=TEXT, fetched_at=UTC_TIME, file_text=TEXT
)

BASKET_MEMBERS_SCHEMA = build_schema(basket_id=LONG, ticker=TEXT)

TIER_LOG_SCHEMA = build_schema(record_id=LONG, ticker=TEXT, bar_date=DATE, tier=TEXT)

JSON_RECORDS_SCHEMA = build_schema(record_id=LONG, record_json=TEXT)

INDICATOR_LOG_SCHEMA = build_schema(
    record_id=LONG,
    ticker=TEXT,
    bar_date=DATE,
    **_BAR_VALUE_TYPES,
    sma20=DOUBLE,
    sma50=DOUBLE,
    sma200=DOUBLE,
    macd=DOUBLE,
    macd_signal=DOUBLE,
    rsi=DOUBLE,
    williams_r=DOUBLE,
    mfi=DOUBLE,
    cci=DOUBLE,
    obv=LONG,
    ad_line=DOUBLE,
    rsi_prev=DOUBLE,
    macd_prev=DOUBLE,
    williams_r_prev=DOUBLE,
    cci_prev=DOUBLE,
    score=INT,
    tier=TEXT,
    conditions=TEXT,
)

BACKTEST_LOG_SCHEMA = build_schema(
    record_id=LONG,
    run_date=DATE,
    metric_type=TEXT,
    ticker=TEXT,
    tier=TEXT,
    pick_year=INT,
    total_picks=LONG,
    winning_picks=LONG,
    losing_picks=LONG,
    win_rate_pct=DOUBLE,
    loss_rate_pct=DOUBLE,
    avg_win_pct=DOUBLE,
    avg_loss_pct=DOUBLE,
    avg_return_pct=DOUBLE,
    signal_name=TEXT,
    total_triggers=LONG,
    winning_triggers=LONG,
    winning_pct=DOUBLE,
)

HOLDING_SNAPSHOTS_SCHEMA = build_schema(
    holding_id=LONG,
    account_id=LONG,
    file_name=TEXT,
    instrument=TEXT,
    qty=LONG,
    avg_cost=DOUBLE,
    invested=DOUBLE,
)

_CUSTOMER_TYPES = {
    "customer_id": LONG,
    "region_id": LONG,
    "full_name": TEXT,
    "address": TEXT,
    "phone": TEXT,
    "load_timestamp": UTC_TIME,
}

CUSTOMER_VERSIONS_SCHEMA = build_schema(load_id=LONG, **_CUSTOMER_TYPES)

CUSTOMER_DIM_SCHEMA = build_schema(
    **_CUSTOMER_TYPES, start_date=DATE, end_date=DATE, is_current=BOOLEAN
)

LEDGER_TABLE_SCHEMA = build_schema(
    entry_ref=TEXT,
    instrument=TEXT,
    trade_date=DATE,
    qty=LONG,
    amount=DecimalType(18, 2),
    remark=TEXT,
)

LEDGER_FILES_SCHEMA = build_schema(file_id=LONG, file_name=TEXT, file_text=TEXT)
