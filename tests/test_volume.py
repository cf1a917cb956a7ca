"""Tests for shuffle and materialization behavior when inputs exceed the broadcast threshold."""

import re
from dataclasses import replace
from datetime import timedelta
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, udf

from tests.support import (
    ts,
    make_df,
    make_order,
    physical_plan,
    rows,
    make_sales_df,
    write_landing,
)
from tillhouse.affinity import analyses, overlap
from tillhouse.affinity import baskets as basket_rows
from tillhouse.affinity.companions import top_companions
from tillhouse.affinity.queries import product_groups
from tillhouse.learning import unusual_days
from tillhouse.learning.recommend import recommend
from tillhouse.model import screening
from tillhouse.model.facts import validate_priced_orders, validate_sales, widen_orders
from tillhouse.model.star import Star, build_star, named_sales
from tillhouse.operators import dedupe, graph, sizing, skew
from tillhouse.operators.joins import flag_known_keys, lookup, materialized_lookup
from tillhouse.plans.orders import add_sales
from tillhouse.quality.inspection import fact_differences
from tillhouse.reports.customers import wide_sales_cube
from tillhouse.reports.estimates import buyers_rollup
from tillhouse.reports.standard import monthly_volatility, revenue_spikes
from tillhouse.sources.landing import read_staging
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import FILE_COLUMN, Warehouse
from tillhouse.streaming import affinity

NOON = ts("2019-03-09 12:00")
BASKETS_SCHEMA = "basket long, product_id long, sales long"


def session_with_limit(spark, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    return session


def shuffle_keys(df) -> list[list[str]]:
    """Return the key columns of each hash-partitioned shuffle in the physical plan of `df`."""
    arguments = re.findall(r"Arguments: hashpartitioning\((.*)", physical_plan(df))
    return [re.findall(r"(\w+)#", keys) for keys in arguments]


def spy_on(monkeypatch, module, name) -> list[tuple]:
    """Patch `module.<name>` and return a list that records the positional arguments of each call."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def make_instrumented_star(session):
    """Return an accumulator that counts evaluated sales rows, and a star schema with 300 sales."""
    eval_count = session.sparkContext.accumulator(0)
    product_udf = udf(
        lambda order_id: eval_count.add(1) or order_id % 100, "long", useArrow=False
    ).asNondeterministic()
    sales = make_sales_df(session, [(NOON, i % 7, 0, 1) for i in range(300)])
    return eval_count, Star(
        stores=make_df(session, "store_id long, store_name string", [(1, "North")]),
        suppliers=make_df(
            session, "supplier_id long, supplier_name string", [(5, "Acme")]
        ),
        products=session.range(100).selectExpr(
            "id AS product_id", "'Mug' AS product_name", "5L AS supplier_id"
        ),
        customers=session.range(7).toDF("customer_id"),
        sales=materialize(sales).withColumn("product_id", product_udf("order_id")),
    )


def test_lookup_avoids_shuffle_when_dimension_fits_in_memory(spark):
    session = session_with_limit(spark, "1k")
    result = lookup(
        session.range(5_000),
        session.range(500).withColumn("twice", col("id") * 2),
        "id",
    )
    assert shuffle_keys(result) == []
    assert rows(result) == [(key, key * 2) for key in range(500)]


def test_lookup_limit_respects_heap_size_and_disabled_broadcasts(spark, monkeypatch):
    assert sizing.lookup_limit(session_with_limit(spark, "-1")) < 0
    assert sizing.lookup_limit(session_with_limit(spark, "1k")) == 32 * 1024
    monkeypatch.setattr(sizing, "HEAP_PER_BROADCAST", 2**40)
    assert sizing.lookup_limit(session_with_limit(spark, "1k")) == 1024


def test_flag_known_keys_avoids_shuffle_when_few_keys_are_unknown(spark):
    session = session_with_limit(spark, "1k")
    keys = [None, -2, -2, *range(200)]
    facts = make_df(session, "id long", [(key,) for key in keys])
    result = flag_known_keys(facts, session.range(5_000), "id", "known", facts)
    assert shuffle_keys(result) == []
    assert rows(result) == [(key, key is not None and key >= 0) for key in keys]


def test_materialized_lookup_follows_left_join_semantics(unbroadcast):
    dimension = make_df(
        unbroadcast, "id long, name string", [(1, "one"), (None, "none")]
    )
    assert rows(materialized_lookup(unbroadcast.range(2), dimension, "id", "left")) == [
        (0, None),
        (1, "one"),
    ]


@pytest.mark.parametrize("limit", ["1k", "-1"])
def test_buyers_rollup_evaluates_fact_once(spark, limit):
    eval_count, star = make_instrumented_star(session_with_limit(spark, limit))
    assert rows(buyers_rollup(star), "order_count", "buyers_estimate") == [(300, 7)] * 4
    assert eval_count.value == 300


@pytest.mark.parametrize("limit", ["1k", "-1"])
def test_star_join_evaluates_fact_once(spark, limit):
    eval_count, star = make_instrumented_star(session_with_limit(spark, limit))
    assert (
        rows(named_sales(star), "product_name", "supplier_name", "store_name")
        == [("Mug", "Acme", "North")] * 300
    )
    assert eval_count.value == 300


def test_recommend_aggregates_and_ranks_in_one_shuffle(spark):
    result = recommend(
        make_sales_df(
            spark,
            [(NOON, *purchase, 1) for purchase in [(1, 10), (2, 10), (2, 11), (3, 12)]],
        ),
        k=1,
    )
    assert [keys for keys in shuffle_keys(result) if "from" not in keys] == [["basket"]]
    assert rows(result, "customer_id", "product_id") == [(1, 11), (2, 12), (3, 10)]


def test_recommend_salts_ranking_for_skewed_customer(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", skew.SAMPLED_ROWS_PER_SLICE)
    result = recommend(
        make_sales_df(
            spark, [(NOON, int(product >= 150), product, 1) for product in range(160)]
        ),
        k=2,
    )
    assert ["basket", skew.SALT_COLUMN] in shuffle_keys(result)
    assert rows(result, "customer_id", "position", "product_id") == [
        (0, 1, 150),
        (0, 2, 151),
        (1, 1, 0),
        (1, 2, 1),
    ]


def test_page_rank_sums_contributions_without_extra_shuffle(spark, monkeypatch):
    materialize_calls = spy_on(monkeypatch, graph, "materialize")
    edges = make_df(
        session_with_limit(spark, "1k"),
        "low long, high long, weight long",
        [(n, n + 50, 3) for n in range(50)],
    )
    assert rows(graph.page_rank(edges, 1, 0.85)) == [
        (node, 1, pytest.approx(0.01)) for node in range(100)
    ]
    assert "ENSURE_REQUIREMENTS" not in physical_plan(materialize_calls[-1][0])


def test_companions_are_ranked_without_shuffling_pairs(spark):
    result = top_companions(
        make_df(
            spark,
            BASKETS_SCHEMA,
            [(1, 10, 2), (1, 11, 3), (1, 12, 1), (2, 10, 1), (2, 12, 1)],
        ),
        1,
    )
    assert shuffle_keys(result) == [["basket"], ["product_id"]]
    assert rows(result) == [(10, 1, 11, 6), (11, 1, 10, 6), (12, 1, 10, 3)]


def test_hot_product_pairs_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", skew.SAMPLED_ROWS_PER_SLICE)
    baskets = make_df(
        spark,
        BASKETS_SCHEMA,
        [(n, product, 1) for n in range(120) for product in (0, 1, 2 + n % 3)],
    )
    result = top_companions(baskets, 1)
    assert ["product_id", "companion_id"] in shuffle_keys(result)
    assert rows(result) == [
        (0, 1, 1, 120),
        (1, 1, 0, 120),
        (2, 1, 0, 40),
        (3, 1, 0, 40),
        (4, 1, 0, 40),
    ]
    assert rows(overlap.count_shared_baskets(baskets, 41)) == [(0, 1, 120, 120, 120)]


def test_cube_buyer_count_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 8)
    sales = make_sales_df(spark, [(NOON, i % 5 or None, 10, 1) for i in range(70)])
    cube = wide_sales_cube(
        sales.withColumns(
            {"store_name": lit("North"), "gender": lit(None).cast("string")}
        )
    )
    assert [keys for keys in shuffle_keys(cube) if "customer_id" in keys] == [
        ["customer_id"]
    ]
    assert (
        int(
            re.search(r"hashpartitioning\(customer_id#\w+, (\d+)", physical_plan(cube))[
                1
            ]
        )
        >= 70
    )
    assert rows(cube, "rolled_up", "order_count", "buyers", "revenue") == [
        (level, 70, 4, 70) for level in range(8)
    ]


def test_count_shared_baskets_scales_partitions_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1)
    count_calls = spy_on(monkeypatch, overlap, "_count")
    baskets = make_df(
        spark,
        BASKETS_SCHEMA,
        [(basket, product, 1) for basket in range(70) for product in (10, 11)],
    )
    result = overlap.count_shared_baskets(baskets, 5, Fraction(3, 10))
    assert shuffle_keys(result) == [["basket"], ["product_id"]]
    assert (
        int(
            re.search(
                r"hashpartitioning\(product_id#\w+, (\d+)",
                physical_plan(count_calls[0][0]),
            )[1]
        )
        >= 70
    )
    assert rows(result) == [(10, 11, 70, 70, 70)]


def test_product_groups_builds_edges_without_shuffling_pairs(spark, monkeypatch):
    component_calls = spy_on(monkeypatch, analyses, "component_roots")
    sales = make_sales_df(
        spark,
        [(NOON, customer, product, 1) for customer in range(3) for product in (10, 11)],
    )
    assert rows(analyses.product_groups(sales)) == [(10, 10, 2), (11, 10, 2)]
    assert shuffle_keys(component_calls[0][0]) == [["basket"], ["product_id"]]


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    """Return 200 transactions and their star schema, with products and customers above the broadcast threshold."""
    landing = write_landing(
        tmp_path_factory.mktemp("chain"),
        staging_transactions=[make_order(i, i, customer_id=i) for i in range(200)],
        staging_products=[(i, "Mug", "$2", 5, "Acme", 1, "North") for i in range(200)],
        staging_customers=[(i, "Ada", "female") for i in range(200)],
    )
    staging = read_staging(session_with_limit(spark, "1k"), landing)
    star = build_star(staging)
    return staging.transactions, replace(star, customers=materialize(star.customers))


def test_load_shuffles_sales_only_for_deduplication(chain):
    deduplicated = validate_sales(*chain).settled().valid()
    assert shuffle_keys(deduplicated) == [["order_id", "_heat"]]
    assert rows(deduplicated, "total_sale") == [(2,)] * 200


def test_fact_write_uses_one_shuffle(chain, warehouse, monkeypatch):
    with warehouse.change() as change:
        append_calls = spy_on(monkeypatch, change, "append_split")
        add_sales(change, "sales", *chain)
    assert len(shuffle_keys(append_calls[0][0])) == 1
    assert warehouse.read("sales").count() == 200


def test_fact_differences_shuffles_each_side_once(chain):
    transactions, star = chain
    differences = fact_differences(
        star.sales, validate_priced_orders(transactions, star.products).accepted()
    )
    assert shuffle_keys(differences) == [["order_id"]] * 2
    assert rows(differences) == []


def test_fact_for_model_training_uses_one_shuffle(chain):
    _, star = chain
    assert shuffle_keys(star.sales) == [["order_id"]]


def test_large_batch_is_priced_without_shuffle(chain):
    transactions, star = chain
    assert shuffle_keys(validate_priced_orders(transactions, star.products).rows) == []


def test_large_batch_joins_product_names_without_shuffle(chain):
    transactions, star = chain
    enriched = widen_orders(
        validate_priced_orders(transactions, star.products), star
    ).valid()
    assert ["product_id"] not in shuffle_keys(enriched)
    assert rows(enriched, "customer_name", "product_name") == [("Ada", "Mug")] * 200


def test_basket_aggregation_scales_partitions_with_sales_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2)
    materialize_calls = spy_on(monkeypatch, basket_rows, "materialize")
    purchases = [
        (customer, product)
        for customer in (None, *range(20))
        for product in (10, 10, 11, None)
    ]
    assert rows(
        analyses.similar_products(
            make_sales_df(spark, [(NOON, *pair, 1) for pair in purchases])
        )
    ) == [(10, 11, 1.0)]
    assert rows(materialize_calls[0][0]) == [
        (customer, *item) for customer in range(20) for item in [(10, 2), (11, 1)]
    ]
    assert shuffle_keys(materialize_calls[0][0].select("*")) == [["basket"]]
    assert (
        int(
            re.search(
                r"hashpartitioning\(basket#\w+, (\d+)",
                physical_plan(materialize_calls[0][0]),
            )[1]
        )
        >= 30
    )


def test_count_occurrences_preaggregates_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", skew.SAMPLED_ROWS_PER_SLICE)
    purchases = make_df(
        spark,
        "basket long, product_id long",
        [(1, 10), (1, 11)] * 60 + [(2, 10), (None, None)] * 2,
    )
    counts = skew.count_occurrences(purchases, "basket")
    assert shuffle_keys(counts) == [["basket"], ["basket", "product_id"]]
    assert rows(counts) == [(None, None, 2), (1, 10, 60), (1, 11, 60), (2, 10, 2)]


def test_product_groups_shuffles_only_duplicate_orders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dedupe, "FEW_ROWS", 0)
    dedupe_calls = spy_on(monkeypatch, screening, "first_per_key")
    orders = [make_order(i, 10 + i % 2, customer_id=i // 2) for i in range(6)]
    landing = write_landing(
        tmp_path,
        staging_transactions=[*orders, make_order(5, 12, received="2019-06-01 12:00")],
        staging_products=[
            (i, "Mug", "$2", 5, "Acme", 1, "North") for i in (10, 11, 12)
        ],
        staging_customers=[(i, "Ada", "female") for i in range(3)],
    )
    assert rows(product_groups(spark, landing)) == [(10, 10, 2), (11, 10, 2)]
    assert [
        rows(duplicates, "order_id")
        for duplicates, keys, _ in dedupe_calls
        if keys == ["order_id"]
    ] == [[(5,), (5,)]]


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_build_star_with_reread_returns_same_sales(
    spark, awkward_landing, monkeypatch, limit
):
    monkeypatch.setattr(dedupe, "FEW_ROWS", 0)
    staging = read_staging(session_with_limit(spark, limit), awkward_landing)
    sales = build_star(staging, reread=True).sales
    assert shuffle_keys(sales) == []
    assert rows(sales) == rows(build_star(staging).sales)


def test_monthly_volatility_does_not_shuffle_by_product(spark):
    _, star = make_instrumented_star(spark)
    report = monthly_volatility(star)
    assert not [keys for keys in shuffle_keys(report) if "product_id" in keys]
    assert rows(report) == [("North", "Acme", "2019-03", 0)]


def test_revenue_spikes_computes_product_mean_without_extra_shuffle(spark):
    product_sales = [(10, 1), (10, 2), (10, 3), (11, 2), (12, 5), (13, 7), (None, 9)]
    star = replace(
        make_instrumented_star(spark)[1],
        products=make_df(
            spark,
            "product_id long, product_name string",
            [(10, "Mug"), (11, "Mug"), (12, "Mug")],
        ),
        sales=make_sales_df(spark, [(NOON, 1, *sale) for sale in product_sales]),
    )
    report = revenue_spikes(star)
    assert ["product_id"] not in shuffle_keys(report)
    assert rows(report) == [
        ("Mug", NOON.date(), 2, 20, "Outlier"),
        ("Mug", NOON.date(), 5, 5, "Normal"),
    ]


def test_load_shuffles_only_duplicate_or_existing_orders(chain, warehouse, monkeypatch):
    monkeypatch.setattr(dedupe, "FEW_ROWS", 0)
    (transactions, star), dedupe_calls = chain, spy_on(
        monkeypatch, screening, "flag_first_per_key"
    )
    with warehouse.change() as change:
        add_sales(
            change,
            "sales",
            transactions.filter("order_id <= 99").union(
                transactions.filter("order_id = 7")
            ),
            star,
        )
        add_sales(change, "sales", transactions.filter("order_id >= 99"), star)
        assert [rows(call[0], "order_id") for call in dedupe_calls] == [
            [(7,), (7,)],
            [(99,), (99,)],
        ]
    assert rows(warehouse.read("sales"), "order_id") == [(i,) for i in range(200)]
    assert rows(warehouse.read("rejected_sales"), "order_id", "reason") == [
        (n, "repeated_order") for n in (7, 99)
    ]


def test_in_place_deduplication_returns_same_valid_and_rejected_rows(
    spark, awkward_landing, monkeypatch
):
    monkeypatch.setattr(dedupe, "FEW_ROWS", 0)
    staging = read_staging(spark, awkward_landing)
    orders = validate_sales(staging.transactions, build_star(staging))
    existing_ids = (
        staging.transactions.select("order_id").filter("order_id % 5 = 0").distinct()
    )
    result = orders.settled_in_place(existing_ids)
    expected = orders.settled(existing_ids)
    assert rows(result.valid()) == rows(expected.valid())
    assert rows(result.refused()) == rows(expected.refused())


def test_daily_product_totals_use_one_shuffle_with_scaled_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4)
    materialize_calls = spy_on(monkeypatch, unusual_days, "materialize")
    days = [NOON + timedelta(days=day) for day in range(10)]
    sales = make_sales_df(
        spark, [(day, customer, 10, 2) for day in days for customer in (1, 1, None)]
    )
    assert rows(unusual_days.unusual_product_days(sales)) == []
    assert shuffle_keys(materialize_calls[0][0]) == [["product_id"]]
    assert (
        int(
            re.search(
                r"hashpartitioning\(product_id#\w+, (\d+)",
                physical_plan(materialize_calls[0][0]),
            )[1]
        )
        >= 30
    )
    assert rows(materialize_calls[0][0]) == [
        (10, day.date(), 3, 6, 20.0) for day in days
    ]


def test_streaming_baskets_stay_in_one_file_and_are_not_fully_materialized(
    spark, tmp_path, monkeypatch
):
    session, materialized = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(
        affinity,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    warehouse = Warehouse(session, tmp_path / "warehouse")
    for products in ([0, 1] * 5 + list(range(2, 20)), [0]):
        with warehouse.change() as change:
            affinity.update_top_pairs(
                change,
                make_sales_df(session, [(NOON, 1, product, 1) for product in products]),
                1,
                2,
            )
        assert (
            len(
                set(
                    rows(
                        warehouse.snapshot().read(affinity.BASKETS, with_files=True),
                        FILE_COLUMN,
                    )
                )
            )
            == 1
        )
    assert rows(materialized[-1], "product_id") == [(0,), (1,)]
    assert rows(warehouse.read(affinity.TOP_PAIRS)) == [(0, 1, 30)]
