"""Reports that compare a flat's price with its peers by district, size and address."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, monotonically_increasing_id

from flatledger.functions import listing_text, money
from flatledger.operators.keyed import (
    broadcast_if_small,
    null_safe_join,
    filter_without_pushdown,
    top_n_per_key,
)
from flatledger.operators.marts import DISTRICT_KEYS
from flatledger.operators.ordered_groups import (
    OrderedGroups,
    group_sum,
    max_before,
    lag_struct,
    sum_before,
)
from flatledger.operators.quantiles import aggregate_with_quantiles, quantile_share
from flatledger.runtime import materialize, repartition_if_small

PEER_GROUP_KEYS = [*DISTRICT_KEYS, "rooms_count"]


def _get_active_listings(history: DataFrame) -> DataFrame:
    return history.where("is_active AND area > 0").withColumn(
        "rate", money.price_per_sqm_nearest_double()
    )


def find_mispriced_flats(
    history: DataFrame, min_peers: int = 10, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Find active listings whose unit price is more than `iqr_multiplier` IQRs outside their peer group's quartiles."""
    listings = _get_active_listings(history).where("district IS NOT NULL")
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    peer_stats = aggregate_with_quantiles(
        listings, PEER_GROUP_KEYS, [count("*").alias("peers")], {"rate": quartiles}
    )
    eligible_stats = broadcast_if_small(
        materialize(peer_stats.where(f"peers >= {min_peers:d}"))
    )
    margin_expr = f"{float(iqr_multiplier)}D * (q3 - q1)"
    side_expr = f"CASE WHEN rate < q1 - {margin_expr} THEN 'low' WHEN rate > q3 + {margin_expr} THEN 'high' END AS side"
    return (
        null_safe_join(listings, eligible_stats, PEER_GROUP_KEYS)
        .selectExpr(
            "id",
            "flat_hash",
            *PEER_GROUP_KEYS,
            "rate AS price_per_meter",
            "peers",
            *quartiles,
            side_expr,
        )
        .where("side IS NOT NULL")
    )


def value_by_comparables(history: DataFrame, k: int = 5) -> DataFrame:
    """Value each active listing at the median unit price of its `k` nearest peers by area; ties go to the lower id.

    Avoids a pairwise self-join. Flats with the same area share their nearest neighbours, apart from
    themselves, so one list of `k` + 1 candidates is built per distinct area, using the lowest ids of that
    area and of the `k` areas on either side. Areas have a precision of 0.01 square metres, so their
    cardinality doesn't grow with the number of flats.
    """
    listings = _get_active_listings(history).select(
        "id", "price", *PEER_GROUP_KEYS, "area", "rate"
    )
    area_keys = [*PEER_GROUP_KEYS, "area"]
    area_groups = (
        top_n_per_key(listings.where("district IS NOT NULL"), area_keys, ["id"], k + 1)
        .groupBy(*area_keys)
        .agg(expr("collect_list(struct(area, id, rate)) AS flats"))
    )
    window_spec = f"PARTITION BY {', '.join(PEER_GROUP_KEYS)} ORDER BY area ROWS BETWEEN {k:d} PRECEDING AND {k:d} FOLLOWING"
    by_distance = "sort_array(transform(nearby, peer -> struct(abs(peer.area - area) AS gap, peer.id, peer.rate)))"
    candidates = area_groups.withColumn(
        "nearby", expr(f"flatten(collect_list(flats) OVER ({window_spec}))")
    ).selectExpr(*area_keys, f"slice({by_distance}, 1, {k + 1}) AS shortlist")
    median_expr = (
        "(get(rates, (size(rates) - 1) DIV 2) + get(rates, size(rates) DIV 2)) / 2"
    )
    return (
        null_safe_join(listings, candidates, area_keys, "left")
        .withColumn(
            "chosen", expr(f"slice(filter(shortlist, peer -> peer.id != id), 1, {k})")
        )
        .withColumn("rates", expr("sort_array(chosen.rate)"))
        .selectExpr(
            "id",
            "price",
            "coalesce(array_size(chosen), 0) AS comparables",
            "CAST(array_max(chosen.gap) AS DECIMAL(10, 2)) AS max_area_gap",
            f"double(area) * {median_expr} AS estimated_price",
        )
    )


def compare_prices_by_address(raw: DataFrame) -> DataFrame:
    """Rank non-fake ads by unit price within each day and exact address, with each ad's ratio to the group median."""
    address_keys = ["snapshot_date", "address"]
    parsed = repartition_if_small(
        raw.where("address != ''").select(*address_keys, "id", "title", "price")
    ).withColumns(
        {"price": listing_text.price("price"), "area": listing_text.area("title")}
    )
    valid = filter_without_pushdown(parsed, ~money.is_fake()).select(
        *address_keys, "id", money.price_per_sqm_double().alias("value")
    )
    # A materialized row id breaks ties between exact duplicates, so a skewed address can be split at any row.
    ads = materialize(valid.withColumn("row_no", monotonically_increasing_id()))
    ranked = (
        OrderedGroups.of(ads, address_keys, ["value", "row_no"])
        .scan(below=sum_before("1"), total=group_sum("1"), before=lag_struct("value"))
        .with_column("weight", lit(1))
        .with_column(
            "first_of_its_rate", expr("IF(value <=> before.value, NULL, below)")
        )
        .scan(
            earlier_first=max_before("first_of_its_rate"),
            address_median=group_sum(quantile_share(0.5)),
        )
    )
    return ranked.rows().selectExpr(
        "snapshot_date",
        "id",
        "address",
        "value AS price_per_meter",
        "total AS ads",
        "coalesce(first_of_its_rate, earlier_first) AS cheaper_ads",
        "address_median",
        "value / address_median AS ratio",
    )


def compute_trimmed_unit_prices(
    history: DataFrame, num_stddevs: float = 3
) -> DataFrame:
    """Compute each district's mean unit price, applying iterative sigma clipping until no outliers remain.

    The retained prices always form an interval, so the iteration state is one row per district.
    Each pass is one aggregation over the unconverged districts; the price rows are never shuffled.
    """
    unit_prices = materialize(
        _get_active_listings(history).select(*DISTRICT_KEYS, "rate")
    )
    # The tolerance prevents floating-point error from dropping a value exactly on the boundary.
    margin_expr = f"({float(num_stddevs)}D * stddev_pop(rate) + 1e-13 * abs(avg(rate)))"
    aggregations = [
        expr("count(*) AS kept_flats"),
        expr("avg(rate) AS mean_rate"),
        expr("min(rate) AS min_rate"),
        expr("max(rate) AS max_rate"),
        expr(f"greatest(min(rate), avg(rate) - {margin_expr}) AS low"),
        expr(f"least(max(rate), avg(rate) + {margin_expr}) AS high"),
    ]
    has_outliers = "min_rate < max_rate AND (min_rate < low OR high < max_rate)"
    initial_stats = (
        unit_prices.groupBy(*DISTRICT_KEYS)
        .agg(*aggregations)
        .selectExpr("*", "kept_flats AS total_flats", "0 AS rounds")
    )
    stats = materialize(initial_stats)
    while unconverged_count := stats.where(has_outliers).count():
        bounds = stats.where(has_outliers).withColumn("rounds", expr("rounds + 1"))
        with_bounds = null_safe_join(
            unit_prices, broadcast_if_small(bounds, unconverged_count), DISTRICT_KEYS
        )
        inliers = with_bounds.where("rate BETWEEN low AND high")
        trimmed_stats = inliers.groupBy(*DISTRICT_KEYS, "total_flats", "rounds").agg(
            *aggregations
        )
        stats = materialize(
            stats.where(f"NOT ({has_outliers})").unionByName(trimmed_stats)
        )
    return stats.select(
        *DISTRICT_KEYS,
        "total_flats",
        "kept_flats",
        "rounds",
        "mean_rate",
        "min_rate",
        "max_rate",
    )
