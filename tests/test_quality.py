from decimal import Decimal

import pytest

from flatledger import schemas
from flatledger.operators import quality
from flatledger.operators.quality import QualityError
from flatledger.plans import raw_layer, silver_layer
from tests.builders import (
    day,
    make_dataframe,
    make_raw_listing,
    make_silver_row,
    version,
)


def test_raw_rules_pass_at_threshold_and_fail_beyond_it(spark):
    defects = [
        ("id", None, 10),
        ("id", 7_000_099, 11),
        ("price", "", 5),
        ("price", None, 6),
        ("address", "", 5),
    ]
    defects += [("address", "", 6), ("metro", None, 100)]
    rows = [
        make_raw_listing(
            index, day_number, **({column: value} if index < count else {})
        )
        for day_number, (column, value, count) in enumerate(defects, 1)
        for index in range(100)
    ]
    profile_df = quality.profile_raw(make_dataframe(spark, rows, schemas.RAW))
    gate_results = quality.evaluate_gate(
        profile_df, quality.RAW_RULES, map(day, range(1, 9))
    )
    expected_failures = [
        [],
        ["unique_ids_rate"],
        [],
        ["valid_prices_rate"],
        [],
        ["valid_addresses_rate"],
        [],
        ["total_rows"],
    ]
    assert [result.failed_rules for result in gate_results] == expected_failures
    quality.enforce_gate(gate_results[::2])
    with pytest.raises(
        QualityError, match="2025-12-18 fails the rule on unique_ids_rate with 0.89"
    ):
        quality.enforce_gate(gate_results)


def test_silver_rules_pass_at_threshold_and_warnings_do_not_fail_gate(spark):
    def make_snapshot(
        day_number,
        flats=150,
        okrugs=12,
        districts=127,
        area="5",
        top_area="1500",
        price=1_000_000,
    ):
        locations = [
            {"okrug": str(index % okrugs), "district": str(index % districts)}
            for index in range(flats)
        ]
        return [
            make_silver_row(
                str(index),
                day_number,
                price,
                area=Decimal(top_area if index else area),
                **location,
            )
            for index, location in enumerate(locations)
        ]

    daily_overrides = [
        {},
        {"flats": 0},
        {"flats": 149},
        {"okrugs": 13},
        {"area": "4.99"},
        {"price": 999_999},
    ]
    daily_overrides += [{"districts": 128}, {"top_area": "1500.01"}]
    silver_df = make_dataframe(
        spark,
        [
            row
            for day_number, overrides in enumerate(daily_overrides)
            for row in make_snapshot(day_number, **overrides)
        ],
        schemas.SILVER,
    )
    raw_df = make_dataframe(
        spark,
        [make_raw_listing(1, day_number) for day_number in range(len(daily_overrides))]
        * 200,
        schemas.RAW,
    )
    daily_results = (
        quality.apply_gate(
            quality.profile_silver(silver_df, raw_df), quality.SILVER_RULES
        )
        .orderBy("snapshot_date")
        .collect()
    )
    expected_failures = [
        None,
        "silver_count",
        "percent_removed",
        "okrugs",
        "min_area",
        "min_price",
        None,
        None,
    ]
    assert [(row.failed_rule, row.passed) for row in daily_results] == [
        (rule, rule is None) for rule in expected_failures
    ]
    expected_warnings = [(False, False)] * 6 + [(True, False), (False, True)]
    assert [
        (row.warn_districts, row.warn_area) for row in daily_results
    ] == expected_warnings


def test_evaluate_gate_returns_and_logs_warnings(spark, caplog):
    silver_df = make_dataframe(
        spark, [make_silver_row("a", 1, 10**9, area=Decimal(2000))], schemas.SILVER
    )
    profile_df = quality.profile_silver(
        silver_df, make_dataframe(spark, [make_raw_listing()], schemas.RAW)
    )
    [result] = quality.evaluate_gate(profile_df, quality.SILVER_RULES, [day(1)])
    assert result.passed and result.warnings == ["max_area"]
    assert "warnings ['max_area']" in caplog.text


def test_nulls_and_duplicate_keys_fail_write(spark, lake):
    history_df = make_dataframe(
        spark, [version(1, "a"), version(2, "a", district=None)], schemas.HISTORY
    )
    assert quality.require_unique_key(history_df, ["id"]).count() == 2
    for key, expected_error in [
        ("flat_hash", "not unique"),
        ("district", "district must not be null"),
    ]:
        with pytest.raises(Exception, match=expected_error):
            quality.require_unique_key(history_df, ["okrug", key]).count()
    with pytest.raises(Exception, match="price must not be null"):
        lake.history.seed(
            make_dataframe(spark, [version(1, "a", None)], schemas.HISTORY)
        )
    assert not lake.history.is_ready()


def test_log_quality_rerun_updates_only_requested_day(spark, lake):
    for days, copies in [([day(1), day(2)], 1), ([day(2)], 3)]:
        raw_df = make_dataframe(
            spark,
            [make_raw_listing(1, 1), make_raw_listing(1, 2)] * copies,
            schemas.RAW,
        )
        silver_layer.log_quality(
            lake, days, raw_df, make_dataframe(spark, [], schemas.SILVER)
        )
    metrics_df = (
        lake.quality_results.read()
        .where("metric = 'total_rows'")
        .select("run_date", "value")
    )
    assert sorted(metrics_df.collect()) == [(day(1), 1), (day(2), 3)]


def test_deduplicate_raw_days_rewrites_only_partitions_with_duplicates(spark, lake):
    rows = [make_raw_listing(1, 1), make_raw_listing(1, 2), make_raw_listing(1, 2)]
    raw_layer.archive_listings(
        lake, make_dataframe(spark, rows, schemas.RAW), [day(1), day(2)]
    )
    original_files = lake.raw.read([day(1)]).inputFiles()
    assert raw_layer.deduplicate_raw_days(lake) == [day(2)]
    assert lake.raw.read([day(1)]).inputFiles() == original_files
    assert [lake.raw.ready_rows(day(day_number)) for day_number in (1, 2)] == [1, 1]
