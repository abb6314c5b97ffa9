"""Parse raw listings from JSON Lines, recording a rejection reason for each invalid line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_like,
    regexp_replace,
    regexp_substr,
    when,
    year,
)

from flatledger import schemas
from flatledger.functions import json_text
from flatledger.operators.keyed import null_safe_join, filter_without_pushdown
from flatledger.runtime import materialize, repartition_if_small

_DATE_PARTITION_PATTERN = r"year=\d{4}/month=\d\d/day=\d\d/"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)


def extract_partition_date(path: Column | str) -> Column:
    """Extract the date from the path's first date partition, or null if it is missing or invalid."""
    partition_path = regexp_substr(path, lit(_DATE_PARTITION_PATTERN))
    partition_date = regexp_replace(
        partition_path, r"year=(\d+)/month=(\d+)/day=(\d+)/", "$1-$2-$3"
    ).try_cast("date")
    return when(year(partition_date) > 0, partition_date)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields and set `reason` to its first error. Only invalid lines keep their text."""
    extractors = {
        name: json_text.string_member for name in schemas.RAW_RECORD.names
    } | {"id": json_text.integer_member}
    fields = {name: extract("members", name) for name, extract in extractors.items()}
    has_type_mismatch = greatest(
        *(json_text.is_set("members", name) & isnull(name) for name in fields)
    )
    parsed_at = when(
        regexp_like("parsed_at", lit(_ISO_TIMESTAMP_PATTERN)),
        col("parsed_at").try_cast(schemas.TIME),
    )
    reason = expr(r"""CASE WHEN snapshot_date IS NULL THEN 'bad_path'
                 WHEN NOT line_text RLIKE '[^ \t\r\n]' THEN 'blank'
                 WHEN members IS NULL THEN 'not_object'
                 WHEN mistyped THEN 'bad_type'
                 WHEN link IS NULL THEN 'no_link'
                 WHEN parsed_at IS NULL THEN 'bad_time' END""")
    return (
        _with_json_fields(lines)
        .withColumns({"snapshot_date": extract_partition_date("file_path"), **fields})
        .withColumns({"mistyped": has_type_mismatch, "parsed_at": parsed_at})
        .withColumn("reason", reason)
        .withColumn("line_text", expr("IF(reason IS NULL, NULL, line_text)"))
        .drop("members", "mistyped")
    )


def select_valid_lines(validated_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the valid raw listings, plus any `extra_columns`, from the output of `validate_lines`."""
    return filter_without_pushdown(validated_lines, isnull("reason")).select(
        *schemas.LOADED_LINES.names, *extra_columns
    )


def select_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Select the lines to quarantine from the output of `validate_lines`."""
    return filter_without_pushdown(validated_lines, isnotnull("reason")).select(
        *schemas.QUARANTINED_LINES.names
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count objects by file, top-level key and JSON type, including objects that are missing a declared key."""
    declared_keys = schemas.RAW_RECORD.names
    objects = filter_without_pushdown(
        _with_json_fields(lines.select("file_path", "line_text")), isnotnull("members")
    )
    keys = objects.withColumn(
        "json_key",
        explode(array_union(json_text.member_names("members"), lit(declared_keys))),
    )
    counts = materialize(
        keys.groupBy(
            "file_path",
            "json_key",
            json_text.member_type("members", "json_key").alias("json_type"),
        ).agg(count("*").alias("line_count"))
    )
    # Each object is counted exactly once per declared key, even if it lacks the key.
    totals = (
        counts.where(counts.json_key == declared_keys[0])
        .groupBy("file_path")
        .agg(expr("sum(line_count) AS objects"))
    )
    drift_columns = {
        "share": expr("line_count / objects"),
        "declared": col("json_key").isin(declared_keys),
    }
    return (
        null_safe_join(counts, totals, ["file_path"])
        .withColumns(drift_columns)
        .drop("objects")
    )


def _with_json_fields(lines: DataFrame) -> DataFrame:
    parsed = repartition_if_small(lines).withColumn(
        "parsed", json_text.parse_envelope("line_text")
    )
    return parsed.withColumn("members", json_text.json_object("parsed")).drop("parsed")
