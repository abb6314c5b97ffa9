"""Schemas for every layer, plus the warehouse's allowed values and constraints."""

from pyspark.sql.types import (
    BinaryType,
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

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
AREA_TYPE = DecimalType(10, 2)

# The city's okrugs (boroughs), the two outer okrugs without districts, and the travel modes to a metro station.
OKRUGS = (
    "НАО",
    "ТАО",
    "ЦАО",
    "САО",
    "ЮАО",
    "ЗАО",
    "ВАО",
    "ЮЗАО",
    "ЮВАО",
    "СЗАО",
    "СВАО",
    "ЗелАО",
)
OUTER_OKRUGS = ("НАО", "ТАО")
METRO_TYPES = ("walk", "transport")

# Maximum string lengths in the warehouse, in code points.
MAX_LENGTHS = {"title": 100, "city": 50, "district": 100, "metro_name": 100}

# The only nullable columns in the history table.
OPTIONAL_COLUMNS = ("district", "metro_name", "metro_min", "metro_type")

# Sentinel `effective_to` value for a version that is still open.
OPEN_END_TIMESTAMP = "9999-12-31 23:59:59"


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(
    table_schema: StructType, without: tuple[str, ...] = ()
) -> dict[str, DataType]:
    return {
        field.name: field.dataType
        for field in table_schema
        if field.name not in without
    }


SEARCH_PAGES = schema(
    page_id=LONG,
    crawl_date=DATE,
    search_url=STRING,
    page_no=INT,
    fetched_at=TIME,
    html=STRING,
)

RAW_LINES = schema(line_id=LONG, file_path=STRING, line_text=STRING)
DATED_LINES = schema(snapshot_date=DATE, **get_column_types(RAW_LINES))
QUARANTINED_LINES = schema(**get_column_types(DATED_LINES), reason=STRING)

RAW_RECORD = schema(
    id=LONG,
    link=STRING,
    title=STRING,
    price=STRING,
    address=STRING,
    metro=STRING,
    parsed_at=TIME,
    description=STRING,
)
RAW = schema(snapshot_date=DATE, **get_column_types(RAW_RECORD))
LOADED_LINES = schema(line_id=LONG, **get_column_types(RAW))
STORED_LINES = schema(**get_column_types(LOADED_LINES), file_path=STRING)
CARDS = schema(
    page_id=LONG, position=INT, crawl_date=DATE, **get_column_types(RAW_RECORD)
)
REJECTS = schema(**get_column_types(RAW), outcome=STRING)

SILVER = schema(
    snapshot_date=DATE,
    id=LONG,
    link=STRING,
    title=STRING,
    is_apartament=BOOLEAN,
    is_studio=BOOLEAN,
    area=AREA_TYPE,
    rooms_count=INT,
    floor=INT,
    total_floors=INT,
    price=LONG,
    address=STRING,
    city=STRING,
    okrug=STRING,
    district=STRING,
    is_new_moscow=BOOLEAN,
    metro_name=STRING,
    metro_min=INT,
    metro_type=STRING,
    parsed_at=TIME,
    description=STRING,
    flat_hash=STRING,
)
# A cleaned row plus the raw fields that may still be needed to compare it with its duplicates.
DEDUP_CANDIDATES = schema(**get_column_types(SILVER), raw_link=STRING, metro=STRING)

FLAT = schema(
    flat_hash=STRING,
    link=STRING,
    title=STRING,
    price=LONG,
    is_apartament=BOOLEAN,
    is_studio=BOOLEAN,
    area=AREA_TYPE,
    rooms_count=INT,
    floor=INT,
    total_floors=INT,
    is_new_moscow=BOOLEAN,
    address=STRING,
    city=STRING,
    okrug=STRING,
    district=STRING,
    metro_name=STRING,
    metro_min=INT,
    metro_type=STRING,
)
STAGE = schema(**get_column_types(FLAT), parsed_at=TIME)
STAGE_QUARANTINE = schema(
    snapshot_date=DATE, **get_column_types(STAGE), rule=STRING, bad_value=STRING
)
HISTORY = schema(
    id=LONG,
    **get_column_types(FLAT),
    effective_from=TIME,
    effective_to=TIME,
    is_active=BOOLEAN
)

MERGE_REPORTS = schema(
    snapshot_date=DATE,
    total_in_stage=LONG,
    closed_missing=LONG,
    closed_changed=LONG,
    inserted=LONG,
    active_after_merge=LONG,
    total_in_history=LONG,
    passed=BOOLEAN,
)
DAY_OUTCOMES = schema(
    snapshot_date=DATE,
    failed_gate=STRING,
    failed_rule=STRING,
    raw_rows=LONG,
    silver_rows=LONG,
    total_in_stage=LONG,
    active_after_merge=LONG,
    total_in_history=LONG,
    logged_metrics=LONG,
)
LAST_CLOSED = schema(id=LONG, flat_hash=STRING, price=LONG, effective_from=TIME)
CURRENT_FLATS = schema(
    flat_hash=STRING,
    link=STRING,
    price=LONG,
    area=AREA_TYPE,
    district=STRING,
    metro_name=STRING,
    first_seen=TIME,
    snapshots=LONG,
    last_snapshot=DATE,
    listed=BOOLEAN,
)
COMPACTED_HISTORY = schema(
    id=LONG,
    flat_hash=STRING,
    link=STRING,
    price=LONG,
    effective_from=TIME,
    effective_to=TIME,
    is_active=BOOLEAN,
    versions=LONG,
)

DISTRICT_CURRENT = schema(
    okrug=STRING,
    district=STRING,
    total_flats=LONG,
    avg_price=LONG,
    avg_price_per_meter=LONG,
    median_price_per_meter=LONG,
    min_price=LONG,
    max_price=LONG,
    updated_at=TIME,
)
METRO_CURRENT = schema(
    metro_name=STRING,
    total_flats=LONG,
    avg_price=LONG,
    avg_price_per_meter=LONG,
    median_price_per_meter=LONG,
    avg_walking_min=DecimalType(12, 2),
    updated_at=TIME,
)
DISTRICT_HISTORY = schema(
    report_date=DATE,
    okrug=STRING,
    district=STRING,
    total_flats=LONG,
    avg_price_per_meter=LONG,
    median_price_per_meter=LONG,
    updated_at=TIME,
)
PRICE_DROPS = schema(
    flat_hash=STRING,
    link=STRING,
    district=STRING,
    area=AREA_TYPE,
    rooms_count=INT,
    old_price=LONG,
    new_price=LONG,
    drop_percent=DecimalType(6, 2),
    drop_abs=LONG,
    updated_at=TIME,
)
MART_QUARANTINE = schema(mart=STRING, report_date=DATE, rule=STRING, content=STRING)

LAST_PRICES = schema(flat_hash=STRING, price=LONG)
PRICE_DROP_ALERTS = schema(
    snapshot_date=DATE,
    flat_hash=STRING,
    link=STRING,
    district=STRING,
    old_price=LONG,
    new_price=LONG,
    drop_abs=LONG,
    drop_percent=DecimalType(6, 2),
)

CRAWL_COUNTS = schema(
    snapshot_date=DATE,
    window_start=TIME,
    id=LONG,
    total_rows=LONG,
    valid_prices=LONG,
    valid_addresses=LONG,
)
CRAWL_WINDOWS = schema(
    snapshot_date=DATE,
    window_start=TIME,
    total_rows=LONG,
    unique_ids=LONG,
    valid_prices=LONG,
    valid_addresses=LONG,
    alert=BOOLEAN,
)
QUALITY_RESULTS = schema(
    run_date=DATE,
    layer=STRING,
    metric=STRING,
    value=DOUBLE,
    threshold=DOUBLE,
    severity=STRING,
    passed=BOOLEAN,
)
AD_SKETCHES = schema(snapshot_date=DATE, total_rows=LONG, ads=BinaryType())

DATASET = schema(
    flat_hash=STRING,
    price_per_meter=DOUBLE,
    is_apartament=BOOLEAN,
    is_studio=BOOLEAN,
    area=DOUBLE,
    rooms_count=INT,
    floor=INT,
    total_floors=INT,
    is_first_floor=BOOLEAN,
    is_last_floor=BOOLEAN,
    is_new_moscow=BOOLEAN,
    okrug=STRING,
    district=STRING,
    metro_min=LONG,
    rel_floor=DOUBLE,
    area_per_room=DOUBLE,
    is_high_rise=BOOLEAN,
)
SPLIT_DATASET = schema(**get_column_types(DATASET), split=STRING, fold=INT)
VALUATIONS = schema(
    snapshot_date=DATE,
    flat_hash=STRING,
    price=LONG,
    area=AREA_TYPE,
    scored=BOOLEAN,
    predicted_price_per_meter=DOUBLE,
    predicted_price=DOUBLE,
)
