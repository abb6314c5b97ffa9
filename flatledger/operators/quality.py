"""Data quality gates. Each layer is profiled in one pass per day, and rules are evaluated against that profile."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from flatledger import schemas
from flatledger.operators.keyed import filter_by_dates
from flatledger.runtime import create_small_df

_LOG = logging.getLogger(__name__)


class QualityError(Exception):
    """Raised when data fails a blocking quality check."""


@dataclass(frozen=True)
class QualityRule:
    """A threshold on a profile metric. Only severity 'fail' blocks a day; 'info' rules have no threshold."""

    metric: str
    comparison: str = ">="
    threshold: float | None = None
    severity: str = "fail"

    @property
    def limit(self) -> str:
        return "double(NULL)" if self.threshold is None else f"{self.threshold}D"

    @property
    def holds(self) -> str:
        """SQL predicate that is true if a profile satisfies the rule. A null metric or threshold passes."""
        return f"coalesce({self.metric} {self.comparison} {self.limit}, true)"


# Rules for both gates, in the order failures are reported. The first rule of each checks for non-empty input.
RAW_RULES = (
    QualityRule("total_rows", ">=", 1),
    QualityRule("unique_ids_rate", ">=", 0.90),
    QualityRule("valid_prices_rate", ">=", 0.95),
    QualityRule("valid_addresses_rate", ">=", 0.95),
    QualityRule("valid_metro_rate", severity="info"),
    QualityRule("valid_description_rate", severity="info"),
)
SILVER_RULES = (
    QualityRule("silver_count", ">=", 1),
    QualityRule("percent_removed", "<=", 25),
    QualityRule("okrugs", "<=", 12),
    QualityRule("min_area", ">=", 5),
    QualityRule("min_price", ">=", 1_000_000),
    QualityRule("districts", "<=", 127, "warn"),
    QualityRule("max_area", "<=", 1500, "warn"),
)
RULES_BY_LAYER = {"raw": RAW_RULES, "silver": SILVER_RULES}

# Maps each completeness metric in the raw profile to the column whose non-empty values it counts.
COMPLETENESS_METRICS = {
    "valid_prices": "price",
    "valid_addresses": "address",
    "valid_metro": "metro",
    "valid_description": "description",
}
_WARNING_FLAGS = {"districts": "warn_districts", "max_area": "warn_area"}
_RAW_COUNTS_SCHEMA = schemas.schema(snapshot_date=schemas.DATE, raw_count=schemas.LONG)


@dataclass(frozen=True)
class GateResult:
    """The result of a quality gate for one day, with the underlying profile metrics."""

    day: date
    rows: int
    failed_rules: list[str]
    warnings: list[str]
    metrics: dict

    @property
    def passed(self) -> bool:
        return not self.failed_rules


def profile_raw(raw: DataFrame) -> DataFrame:
    """Compute daily counts and rates of distinct ids and non-empty fields."""
    completeness_exprs = [
        expr(f"count_if({column} != '') AS {name}")
        for name, column in COMPLETENESS_METRICS.items()
    ]
    counts = raw.groupBy("snapshot_date").agg(
        expr("count(*) AS total_rows"),
        expr("count(DISTINCT id) AS unique_ids"),
        *completeness_exprs,
    )
    return counts.selectExpr(
        "*",
        *(
            f"{name} / total_rows AS {name}_rate"
            for name in ("unique_ids", *COMPLETENESS_METRICS)
        ),
    )


def profile_silver(
    silver: DataFrame, raw: DataFrame, raw_counts: Mapping[date, int] | None = None
) -> DataFrame:
    """For each raw snapshot date, count the rows removed by cleaning and summarize the remaining rows.

    Pass `raw_counts`, the row count for each date that has raw data, to avoid scanning `raw`.
    """
    if raw_counts is None:
        raw_stats = raw.groupBy("snapshot_date").agg(expr("count(*) AS raw_count"))
    else:
        raw_stats = create_small_df(
            raw.sparkSession, raw_counts.items(), _RAW_COUNTS_SCHEMA
        )
    silver_stats = silver.groupBy("snapshot_date").agg(
        expr("count(*) AS silver_count"),
        expr("count(DISTINCT district) AS districts"),
        expr("count(DISTINCT okrug) AS okrugs"),
        expr("min(area) AS min_area"),
        expr("max(area) AS max_area"),
        expr("min(price) AS min_price"),
    )
    daily_stats = raw_stats.join(broadcast(silver_stats), "snapshot_date", "left")
    return daily_stats.fillna(0, ["silver_count", "districts", "okrugs"]).selectExpr(
        "snapshot_date",
        "raw_count",
        "silver_count",
        "raw_count - silver_count AS removed",
        "100 * (raw_count - silver_count) / raw_count AS percent_removed",
        "districts",
        "okrugs",
        "min_area",
        "max_area",
        "min_price",
    )


def apply_gate(profile: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Add the first failed rule, a `passed` flag and one flag per warning rule to the profile."""
    warning_exprs = [
        f"NOT {rule.holds} AS {_WARNING_FLAGS.get(rule.metric, f'warn_{rule.metric}')}"
        for rule in rules
        if rule.severity == "warn"
    ]
    evaluated = profile.selectExpr(
        "*", f"get({_failed_rules_expr(rules)}, 0) AS failed_rule"
    )
    return evaluated.selectExpr("*", "failed_rule IS NULL AS passed", *warning_exprs)


def build_rule_results(
    profile: DataFrame, layer: str, rules: Sequence[QualityRule]
) -> DataFrame:
    """Return one row per day and rule, matching the quality log schema."""
    result_structs = ", ".join(
        f"""struct('{rule.metric}' AS metric, double({rule.metric}) AS value, {rule.limit} AS threshold,
                   '{rule.severity}' AS severity, {rule.holds} AS passed)"""
        for rule in rules
    )
    return profile.select(
        expr("snapshot_date AS run_date"),
        lit(layer).alias("layer"),
        expr(f"inline(array({result_structs}))"),
    )


def evaluate_gate(
    profile: DataFrame, rules: Sequence[QualityRule], dates: Iterable[date]
) -> list[GateResult]:
    """Evaluate the gate for each date. A date with no rows fails the first rule."""
    dates = sorted(set(dates))
    count_metric = rules[0].metric
    metrics_expr = f"struct({', '.join(profile.drop('snapshot_date').columns)})"
    evaluated = filter_by_dates(profile, dates).selectExpr(
        "snapshot_date",
        count_metric,
        _failed_rules_expr(rules),
        _failed_rules_expr(rules, "warn"),
        metrics_expr,
    )
    results = {
        day: GateResult(day, 0, [count_metric], [], {count_metric: 0}) for day in dates
    }
    results |= {
        row[0]: GateResult(*row[:-1], row[-1].asDict()) for row in evaluated.collect()
    }
    for result in results.values():
        level = (
            logging.WARNING if result.failed_rules or result.warnings else logging.INFO
        )
        _LOG.log(
            level,
            "%s: failed rules %s, warnings %s",
            result.day,
            result.failed_rules,
            result.warnings,
        )
    return list(results.values())


def enforce_gate(results: Iterable[GateResult]) -> None:
    """Raise `QualityError` for the first failed day, reporting its first failed rule."""
    for result in results:
        if not result.passed:
            rule = result.failed_rules[0]
            raise QualityError(
                f"{result.day} fails the rule on {rule} with {result.metrics[rule]}"
            )


def assert_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `QualityError` with an example row if `violations` is not empty."""
    if (example := violations.first()) is not None:
        raise QualityError(f"{message}, such as {example.asDict()}")


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy assertion that fails at execution time if any of `columns` is null. Needs no extra pass."""
    null_checks = ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in columns)
    return df.where(
        f"assert_true(coalesce({null_checks}) IS NULL, coalesce({null_checks}) || ' must not be null') IS NULL"
    )


def require_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a lazy assertion that fails at execution time if the key is null or not unique."""
    keys_sql = ", ".join(keys)
    with_key_counts = require_non_null(df, keys).withColumn(
        "_copies", expr(f"count(*) OVER (PARTITION BY {keys_sql})")
    )
    return with_key_counts.where(
        f"assert_true(_copies = 1, 'the key ({keys_sql}) is not unique') IS NULL"
    ).drop("_copies")


def _failed_rules_expr(rules: Sequence[QualityRule], severity: str = "fail") -> str:
    failure_exprs = [
        f"IF({rule.holds}, NULL, '{rule.metric}')"
        for rule in rules
        if rule.severity == severity
    ]
    return f"array_compact(array({', '.join([*failure_exprs, 'string(NULL)'])}))"
