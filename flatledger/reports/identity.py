"""Entity resolution for flats with multiple business keys, using fuzzy address matching and shared ad links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from flatledger.functions import listing_text
from flatledger.operators.components import connected_components
from flatledger.operators.edit_distance import find_similar_pairs
from flatledger.operators.keyed import null_safe_join
from flatledger.runtime import materialize


def find_fuzzy_duplicate_pairs(
    snapshot_df: DataFrame, max_distance: int = 4
) -> DataFrame:
    """Find pairs of flats in one snapshot whose normalised addresses are within `max_distance` edits.

    Both flats must have the same okrug, district, room count, floor, total floors and address digits,
    and their areas may differ by at most one square metre.
    """
    blocking_keys = ["okrug", "district", "rooms_count", "floor", "total_floors"]
    flats_df = snapshot_df.where("district IS NOT NULL").select(
        *blocking_keys,
        "flat_hash",
        "price",
        "area",
        listing_text.digits("address").alias("digits"),
        listing_text.normalise_address("address").alias("spelling"),
        expr("bigint(floor(area)) AS metres"),
    )
    # Assign each flat to two adjacent buckets so areas within one square metre match in bucket floor(larger area).
    bucketed_df = flats_df.withColumn(
        "cell", expr("explode(array(metres, metres + 1))")
    )
    area_condition = (
        "a.cell = greatest(a.metres, b.metres) AND abs(a.area - b.area) <= 1"
    )
    pairs_df = find_similar_pairs(
        bucketed_df,
        [*blocking_keys, "digits", "cell"],
        "flat_hash",
        "spelling",
        max_distance,
        area_condition,
    )
    return pairs_df.selectExpr(
        "a.flat_hash AS flat_hash_a",
        "b.flat_hash AS flat_hash_b",
        "distance",
        "CAST(abs(a.area - b.area) AS DECIMAL(10, 2)) AS area_gap",
        "a.price AS price_a",
        "b.price AS price_b",
    )


def resolve_identity_groups(history_df: DataFrame) -> DataFrame:
    """Assign each flat key to its connected component: all keys transitively connected by shared ad links."""
    flat_links_df = history_df.groupBy("flat_hash", "link").agg(
        expr("min(effective_from) AS first_seen")
    )
    # Connect keys that share a link to the smallest of them, so each key needs only one edge per link.
    anchors_df = (
        history_df.where("link != ''")
        .groupBy("link")
        .agg(expr("min(flat_hash) AS anchor"))
    )
    edges_df = materialize(
        null_safe_join(flat_links_df, anchors_df, ["link"], "left").drop("link")
    )
    components_df = connected_components(
        edges_df, "flat_hash", "anchor"
    ).withColumnRenamed("node", "flat_hash")

    flats_df = edges_df.groupBy("flat_hash").agg(
        expr("min(first_seen) AS first_seen"),
        expr("count_if(anchor = flat_hash) AS anchored_links"),
    )
    members_df = flats_df.join(components_df, "flat_hash", "left").withColumn(
        "group_id", coalesce("component", "flat_hash")
    )
    group_stats_df = members_df.groupBy("group_id").agg(
        expr("count(*) AS group_flats"),
        expr("sum(anchored_links) AS group_links"),
        expr("min(first_seen) AS first_seen"),
    )
    return null_safe_join(
        members_df.select("flat_hash", "group_id"), group_stats_df, ["group_id"]
    )
