"""Test generic operators against brute-force results, and their skew handling when one key has a third of the rows."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    repeat,
    sequence,
    spark_partition_id,
    when,
)

from tests.support import ts, make_df, collect_tuples, physical_plan, rows
from tillhouse.operators import sizing
from tillhouse.operators.dedupe import first_per_key, flag_first_per_key
from tillhouse.operators.graph import component_roots, page_rank
from tillhouse.operators.joins import lookup, prune_stored_keys
from tillhouse.operators.ranking import running_totals, top_per_group
from tillhouse.operators.skew import SALT_COLUMN

pytestmark = pytest.mark.usefixtures("tiny_slices")

NOON = ts("2019-03-09 12:00")


def session_with(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


@pytest.fixture
def many_tasks(spark):
    return session_with(
        spark,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=32,
        adaptive_enabled=False,
    )


@pytest.fixture(params=["spark", "unbroadcast"])
def session(request):
    return request.getfixturevalue(request.param)


def make_skewed_df(session, hot_key):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    return session.range(0, 9_000, numPartitions=32).select(key.alias("key"))


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        collect_tuples(df.withColumn("task", spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "sign"),
    [("10m", "BroadcastHashJoin"), ("10k", "LeftSemi"), ("-1", SALT_COLUMN)],
)
def test_each_lookup_strategy_matches_plain_join(spark, how, limit, sign):
    session = session_with(spark, autoBroadcastJoinThreshold=limit)
    keys = [(key,) for key in [0] * 150 + [None] * 150 + [-1, *range(100)]]
    fact_df = make_df(session, "key long", keys)
    dimension_df = make_df(
        session,
        "key long, name string",
        [(None, "none"), *((n, str(n)) for n in range(0, 6_000, 2))],
    )
    joined_df = lookup(fact_df, dimension_df, "key", how)
    assert sign in physical_plan(joined_df)
    assert rows(joined_df) == rows(fact_df.join(dimension_df, "key", how))


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_distributes_hot_key_across_partitions(many_tasks, hot_key):
    dimension_df = many_tasks.range(9_000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    fact_df = make_skewed_df(many_tasks, hot_key)
    assert max_partition_share(fact_df.join(dimension_df, "key", "left")) > 1 / 3
    assert max_partition_share(lookup(fact_df, dimension_df, "key", "left")) < 0.1


def test_is_broadcastable_uses_in_memory_size_not_file_size(spark, tmp_path):
    spark.range(200_000).select(repeat(lit("name "), 50).alias("name")).write.parquet(
        str(tmp_path / "names")
    )
    names_df = spark.read.parquet(str(tmp_path / "names"))
    assert sum(file.stat().st_size for file in (tmp_path / "names").iterdir()) < 100_000
    assert not sizing.is_broadcastable(names_df) and sizing.is_broadcastable(
        names_df.distinct()
    )


def test_large_explode_output_is_not_broadcastable(spark):
    assert not sizing.is_broadcastable(
        spark.range(30_000).select(explode(sequence("id", col("id") + 33_333)))
    )


def test_is_broadcastable_handles_missing_size_statistics(spark):
    assert sizing.is_broadcastable(
        spark.createDataFrame([(1, [2])], "id long, more array<long>")
    )


@pytest.mark.parametrize(
    ("limit", "expected"), [("1k", [40, 60]), ("-1", range(40, 61))]
)
def test_stored_keys_are_pruned_to_incoming_keys_or_key_range(spark, limit, expected):
    session = session_with(spark, autoBroadcastJoinThreshold=limit)
    incoming_df = make_df(session, "id long", [(40,), (None,), (60,), (60,)])
    assert rows(prune_stored_keys(session.range(1_000), incoming_df, "id")) == [
        (key,) for key in expected
    ]


def test_first_per_key_sorts_nulls_last(spark):
    records = [(1, None, 0), (1, 2, None), (1, 2, 5), (1, 2, 5), (None, None, 1)]
    input_df = make_df(spark, "key long, a int, b int", records)
    assert rows(first_per_key(input_df, ["key"], ["a", "b"])) == [
        (None, None, 1),
        (1, 2, 5),
    ]


def test_flag_first_per_key_keeps_all_rows_and_flags_only_first_eligible_row(session):
    rng = Random(3)
    keys = [rng.choice([0, 0, rng.randrange(40)]) for _ in range(600)]
    records = [(key, rng.randrange(4), rng.random() < 0.7) for key in keys]
    input_df = make_df(session, "key int, rank int, ok boolean", records)
    flagged = rows(flag_first_per_key(input_df, ["key"], ["rank"], "ok"))
    eligible = [(key, rank) for key, rank, is_eligible in records if is_eligible]
    assert [row[:2] for row in flagged] == sorted(row[:2] for row in records)
    assert [row[:2] for row in flagged if row[2]] == sorted(
        dict(sorted(eligible, reverse=True)).items()
    )


@pytest.mark.parametrize("eligible", [True, False])
def test_flag_first_per_key_distributes_duplicates_across_partitions(
    many_tasks, eligible
):
    skewed_df = make_skewed_df(many_tasks, 7).withColumn("ok", lit(eligible))
    assert (
        max_partition_share(flag_first_per_key(skewed_df, ["key"], ["key"], "ok")) < 0.1
    )


def test_top_per_group_applies_limit_before_shuffle(many_tasks):
    top_df = top_per_group(
        many_tasks.range(1_000).withColumn("odd", col("id") % 2),
        ["odd"],
        [desc("id")],
        2,
    )
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert rows(top_df, "odd", "position", "id") == [
        (0, 1, 998),
        (0, 2, 996),
        (1, 1, 999),
        (1, 2, 997),
    ]


def test_running_totals_accumulate_across_range_partitions_per_group(many_tasks):
    rng = Random(5)
    amounts = {
        group: [rng.randint(-9, 9) for _ in range(size)]
        for group, size in {None: 700, 1: 1, 2: 90}.items()
    }
    records = [
        (group, position, amount)
        for group, series in amounts.items()
        for position, amount in enumerate(series)
    ]
    totals_df = running_totals(
        make_df(many_tasks, "g int, place int, x long", records),
        ["g"],
        ["place"],
        {"x": col("x")},
    )
    assert max_partition_share(totals_df) < 0.25
    assert rows(totals_df, "g", "place", "running_x", "total_x") == [
        (group, position, running_total, sum(series))
        for group, series in amounts.items()
        for position, running_total in enumerate(accumulate(series))
    ]


def test_component_roots_handles_long_chains_and_star_graphs(spark):
    chain = Random(9).sample(range(-20, 40), 60)
    edges = (
        [sorted(edge) for edge in pairwise(chain)]
        + [(spoke, 500) for spoke in range(100, 200)]
        + [(900, 901)]
    )
    components = [chain, [*range(100, 200), 500], [900, 901]]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert rows(
        component_roots(make_df(spark, "low long, high long", edges))
    ) == sorted(expected)


def test_page_rank_matches_reference_power_iteration(session):
    edges = [(0, spoke, spoke % 4 + 1) for spoke in range(1, 120)] + [
        (1, 2, 9),
        (2, 3, 1),
        (200, 201, 5),
    ]
    weights = defaultdict(dict)
    for low, high, weight in edges:
        weights[low][high] = weights[high][low] = weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        score_per_weight = {
            node: score / sum(weights[node].values()) for node, score in scores.items()
        }
        contributions = {
            node: sum(
                score_per_weight[neighbor] * weight
                for neighbor, weight in weights[node].items()
            )
            for node in weights
        }
        scores = {
            node: 0.15 / len(weights) + 0.85 * contributions[node] for node in weights
        }

    actual = rows(
        page_rank(
            make_df(session, "low long, high long, weight long", edges),
            iterations=7,
            damping=0.85,
        )
    )
    assert actual == [
        (node, len(weights[node]), pytest.approx(scores[node], rel=1e-12))
        for node in sorted(weights)
    ]
