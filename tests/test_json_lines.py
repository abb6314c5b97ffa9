from collections import Counter

from flatledger import schemas
from flatledger.plans import raw_layer
from flatledger.queries import cleaning_sql, history_sql, ingestion, streams
from flatledger.sources.line_files import read_lines
from tests import brute_force
from tests.builders import make_arrow_table, day, make_dataframe, make_raw_listing
from tests.comparison import assert_same_rows, to_records, run_sql, read_table_rows

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def test_each_line_is_loaded_or_quarantined(spark, folder):
    lines = read_table_rows(folder, "raw_lines")
    invalid_lines = [
        line | {"reason": reason}
        for line in lines
        if isinstance(reason := brute_force.read_line(line), str)
    ]
    assert_same_rows(ingestion.json_lines_quarantine(spark, folder), invalid_lines)
    assert_same_rows(
        ingestion.json_lines_load(spark, folder), brute_force.loaded_lines(lines)
    )


def test_schema_drift_counts_keys_and_types_per_file(spark, folder):
    object_counts = Counter()
    key_type_counts = Counter()
    for line in read_table_rows(folder, "raw_lines"):
        if (record := brute_force.parse_json_object(line["line_text"])) is not None:
            object_counts[line["file_path"]] += 1
            field_types = {
                name: JSON_TYPES.get(type(value), "null")
                for name, value in record.items()
            }
            field_types = dict.fromkeys(brute_force.FIELDS, "absent") | field_types
            key_type_counts.update(
                (line["file_path"], name, json_type)
                for name, json_type in field_types.items()
            )
    expected = [
        {"file_path": path, "json_key": name, "json_type": json_type}
        | {
            "line_count": count,
            "share": count / object_counts[path],
            "declared": name in brute_force.FIELDS,
        }
        for (path, name, json_type), count in key_type_counts.items()
    ]
    assert_same_rows(ingestion.json_schema_drift(spark, folder), expected)


def test_file_stream_builds_history_from_valid_lines(spark, folder):
    raw_table = make_arrow_table(
        brute_force.loaded_lines(read_table_rows(folder, "raw_lines")), schemas.RAW
    )
    silver_table = run_sql(
        folder, cleaning_sql.CLEANED_SNAPSHOTS, raw_listings=raw_table
    )
    expected = run_sql(
        folder, history_sql.REBUILT_HISTORY, silver_flats=silver_table
    ).drop_columns("opened_on")
    assert_same_rows(streams.stream_files_to_history(spark, folder), expected)


def test_directory_load_is_idempotent(spark, lake, tmp_path):
    rows = [
        make_raw_listing(1),
        make_raw_listing(2, 2, id=None, description="строка\rвторая "),
    ]
    lake.raw.replace(make_dataframe(spark, rows, schemas.RAW), [day(1), day(2)])
    # Simulate a truncated line and a leftover temporary file.
    (tmp_path / "lake/raw/sales/year=2025/month=12/day=17/cut.jsonl").write_text(
        '{"id": 1, "li\n'
    )
    (tmp_path / "lake/raw/temp.jsonl").write_text("{}\n")
    for source in (lake.path("raw"), lake.path("raw"), lake.raw.folder(day(1))):
        raw_layer.load_lines(lake, read_lines(spark, source))
    assert_same_rows(lake.loaded_lines.read().drop("line_id", "file_path"), rows)
    assert sorted(row["reason"] for row in to_records(lake.line_quarantine.read())) == [
        "bad_path",
        "not_object",
    ]
