"""Tests for operators that handle data skew by spreading hot keys across tasks."""

import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from flatledger import schemas
from flatledger.operators import edit_distance, ordered_groups
from flatledger.operators.components import connected_components
from flatledger.operators.keyed import null_safe_join, find_skewed_keys
from flatledger.operators.ordered_groups import OrderedGroups
from flatledger.operators.price_bands import plan_price_bands
from tests.builders import make_dataframe, make_raw_listing
from tests.comparison import assert_same_rows

VALUES_SCHEMA = schemas.schema(
    key=schemas.STRING, turn=schemas.LONG, value=schemas.DOUBLE
)


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def groups():
    rng = random.Random(1)
    return {
        None: [
            rng.choice([5.0, 0.0, -rng.random(), 1000 + rng.random()])
            for _ in range(200)
        ],
        "narrow": [1 + rng.random() / 1e6 for _ in range(101)],
        "equal": [0.1] * 50,
        "far apart": [-1e300, -1e200, -5.0, 0.0, 1e300] * 3,
        "very negative": [-1e7 * (1 + 9 * rng.random()) for _ in range(60)],
        "alone": [3.0],
    }


def make_values_df(spark, groups):
    rows = [
        {"key": key, "turn": position, "value": value}
        for key in groups
        for position, value in enumerate(groups[key])
    ]
    return make_dataframe(spark, rows, VALUES_SCHEMA)


def test_find_skewed_keys_returns_only_hot_key(spark):
    df = spark.range(700_000).selectExpr("IF(id % 3 = 0, -1, id % 50) AS key")
    assert find_skewed_keys(df, ["key"]).collect() == [
        (-1, pytest.approx(233_000, rel=0.3))
    ]


def test_segmented_scans_match_window_functions(splitting_spark, groups):
    ordered = OrderedGroups.of(
        make_values_df(splitting_spark, groups), ["key"], ["turn"]
    )
    assert (
        max(
            row["count"]
            for row in ordered.segmented.groupBy("_segment").count().collect()
        )
        < 100
    )
    scanned = ordered.scan(
        before=ordered_groups.lag_struct("value"),
        after=ordered_groups.lead_struct("value"),
        highest=ordered_groups.max_before("value"),
        earlier=ordered_groups.sum_before("turn"),
        size=ordered_groups.group_sum("1"),
    )
    expected = [
        {
            "key": key,
            "turn": position,
            "earlier": sum(range(position)),
            "size": len(values),
        }
        | {
            "before": [None, *values][position],
            "after": [*values, None][position + 1],
            "highest": preceding_max,
        }
        for key, values in groups.items()
        for position, preceding_max in enumerate([None, *accumulate(values[:-1], max)])
    ]
    flattened_df = (
        scanned.rows()
        .withColumns({name: col(f"{name}.value") for name in ("before", "after")})
        .drop("value")
    )
    assert_same_rows(flattened_df, expected)


def test_join_with_own_aggregate_uses_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    df = session.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "md5(string(id)) AS load"
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"]).selectExpr(
        "max(count)", "count(DISTINCT load)"
    )
    assert joined_df.collect() == [(30_000, 90_000)]
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_connected_components_of_chain_star_and_cycle(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(700), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges_df = make_dataframe(
        spark,
        [{"a": a, "b": b} for a, b in edges * 2],
        schemas.schema(a=schemas.INT, b=schemas.INT),
    )
    expected = [
        {"node": node, "component": min(component)}
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)


def levenshtein(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    previous_costs[column] + (left_char != right_char),
                    previous_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_finds_all_similar_pairs_in_skewed_block(spark, monkeypatch):
    rng = random.Random(4)

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "ж", "щ"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    streets = [
        "городокрайонул" + "".join(rng.choices("абвгдеиклмнопрст", k=12))
        for _ in range(25)
    ]
    texts = [add_typos(street) for street in streets * 5] + [
        "",
        "а",
        "бвгд",
        "еклм",
        "аааааааа",
        "аааа",
    ]
    rows = [
        {"block": int(index % 20 == 0), "key": index, "text": text}
        for index, text in enumerate(texts)
    ]
    expected = [
        {"one": a["key"], "other": b["key"], "distance": distance}
        for a, b in combinations(rows, 2)
        if a["block"] == b["block"]
        and (distance := levenshtein(a["text"], b["text"])) <= 4
    ]
    monkeypatch.setattr(edit_distance, "_TILE_ROWS", 3)
    df = make_dataframe(
        spark,
        rows,
        schemas.schema(block=schemas.INT, key=schemas.INT, text=schemas.STRING),
    )
    pairs_df = edit_distance.find_similar_pairs(df, ["block"], "key", "text", 4)
    assert len(expected) > 100
    assert_same_rows(
        pairs_df.selectExpr("a.key AS one", "b.key AS other", "distance"), expected
    )


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_price_bands_match_sequential_greedy_packing(request, session):
    rng = random.Random(5)
    price_counts = Counter(
        {price: rng.choice([1, 1, 1, 2, 3, 14, 28, 29, 70]) for price in range(1, 150)}
    )
    expected = []
    for max_pages in (1, 2, 60):
        bands = []
        for price, count in sorted(price_counts.items()):
            if not bands or bands[-1]["listings"] + count > 28 * max_pages:
                bands.append(
                    {"band_no": len(bands) + 1, "min_price": price, "listings": 0}
                )
            bands[-1] |= {"max_price": price, "listings": bands[-1]["listings"] + count}
        plan = {"max_pages": max_pages, "rooms_count": 2}
        expected += [
            plan | band | {"fits": band["listings"] <= 28 * max_pages} for band in bands
        ]
    rows = [make_raw_listing(price=str(price)) for price in price_counts.elements()] + [
        make_raw_listing(price=None),
        make_raw_listing(title=None),
    ]
    assert_same_rows(
        plan_price_bands(
            make_dataframe(request.getfixturevalue(session), rows, schemas.RAW),
            (1, 2, 60),
        ),
        expected,
    )
