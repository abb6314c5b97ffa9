"""Listing lifecycle reports: price paths, listing spells and time on market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, product

from flatledger.functions.money import percent_change
from flatledger.operators.history_care import (
    MAX_GAP_DAYS,
    within_gap_condition,
    group_version_runs,
)
from flatledger.operators.ordered_groups import (
    max_before,
    lag_struct,
    sum_before,
    build_timelines,
)


def build_price_paths(history: DataFrame) -> DataFrame:
    """Return one row per flat with its price sequence, cut and raise counts, and longest run of cuts.

    Only price changes, which make up the `prices` array, are collected per flat.
    """
    price_steps = (
        build_timelines(history, "price", "link", "is_active")
        .scan(before=lag_struct("price"))
        .with_column("cut", expr("IF(price < before.price, 1, 0)"))
        .scan(earlier_cuts=sum_before("cut"))
        .scan(
            cuts_before_last_raise=max_before(
                "IF(price > before.price, earlier_cuts, 0)"
            )
        )
        .rows()
    )
    change_expr = "IF(price <=> before.price, NULL, struct(effective_from, id, price))"
    price_paths = price_steps.groupBy("flat_hash").agg(
        expr("count(*) AS versions"),
        expr("count(DISTINCT link) AS links"),
        expr(f"sort_array(collect_list({change_expr})).price AS prices"),
        expr("sum(cut) AS cuts"),
        expr("count_if(price > before.price) AS raises"),
        expr(
            "max(IF(cut = 1, earlier_cuts + 1 - cuts_before_last_raise, 0)) AS longest_cut_run"
        ),
        expr("bool_or(is_active) AS on_offer"),
    )
    total_change = percent_change("element_at(prices, -1)", "prices[0]").alias(
        "total_change_percent"
    )
    return price_paths.select(*price_paths.columns[:-1], total_change, "on_offer")


def build_listing_spells(
    history: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Sessionize each flat's versions into continuous listing spells, spanning price changes and short crawl gaps.

    An open spell has a null `ended_on` and is measured up to the latest `effective_from` date in the history.
    """
    timelines = build_timelines(
        history, "okrug", "rooms_count", "price", "effective_to", "is_active"
    )
    as_of_date = history.selectExpr("date(max(effective_from))").scalar()
    return (
        group_version_runs(timelines, within_gap_condition(max_gap_days))
        .withColumn("today", as_of_date)
        .selectExpr(
            "flat_hash",
            "run_no AS spell_no",
            "first.okrug",
            "first.rooms_count",
            "date(first.effective_from) AS started_on",
            "IF(last.is_active, NULL, date(last.effective_to)) AS ended_on",
            "greatest(datediff(coalesce(ended_on, today), started_on), 0) AS days_listed",
            "first.price AS first_price",
            "last.price AS last_price",
            "versions",
        )
    )


def estimate_survival(
    history: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of flats still listed, by room count and days listed.

    Open spells are right-censored. Spells starting on the history's first date are excluded because
    their true start date is unknown.
    """
    first_date = history.selectExpr("date(min(effective_from))").scalar()
    duration_counts = (
        build_listing_spells(history, max_gap_days)
        .where(col("started_on") > first_date)
        .groupBy("rooms_count", "days_listed")
        .agg(
            expr("count(ended_on) AS removed"),
            expr("count_if(ended_on IS NULL) AS censored"),
        )
    )
    rooms_window = Window.partitionBy("rooms_count")
    at_risk = F.sum(expr("removed + censored")).over(
        rooms_window.orderBy(desc("days_listed"))
    )
    survival = product(expr("1 - removed / at_risk")).over(
        rooms_window.orderBy("days_listed")
    )
    return duration_counts.withColumn("at_risk", at_risk).select(
        "rooms_count",
        "days_listed",
        "at_risk",
        "removed",
        "censored",
        survival.alias("survival"),
    )
