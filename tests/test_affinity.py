"""Compare the exact, optimized basket analyses with brute force, including baskets too wide for pair enumeration."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.support import ts, make_df, collect_tuples, rows, make_sales_df
from tillhouse.affinity.analyses import frequent_product_sets
from tillhouse.affinity.companions import top_companions, top_pairs
from tillhouse.affinity.itemsets import find_frequent_itemsets
from tillhouse.affinity.overlap import count_shared_baskets

MAX_NARROW_SIZE = 6

Baskets = list[Counter]


def generate_baskets(num_wide: int, seed: int = 1) -> Baskets:
    """Generate small baskets skewed towards low product IDs, plus `num_wide` with about half the catalogue each."""
    rng, products = Random(seed), range(40)
    popularity = [1 / (product + 1) for product in products]
    small_baskets = [
        Counter(rng.choices(products, popularity, k=rng.randint(1, MAX_NARROW_SIZE)))
        for _ in range(80)
    ]
    return small_baskets + [
        Counter(rng.choices(products, k=rng.randint(20, 50))) for _ in range(num_wide)
    ]


def make_baskets_df(spark, baskets: Baskets):
    data = [
        (basket_id, *item)
        for basket_id, basket in enumerate(baskets)
        for item in basket.items()
    ]
    return make_df(spark, "basket long, product_id long, sales long", data)


def expected_ranked_pairs(baskets: Baskets) -> list[tuple]:
    frequencies = Counter()
    for basket in baskets:
        frequencies.update(
            {(a, b): basket[a] * basket[b] for a, b in combinations(sorted(basket), 2)}
        )
    return sorted(
        ((*pair, frequency) for pair, frequency in frequencies.items()),
        key=lambda row: (-row[2], row),
    )


@pytest.mark.parametrize(
    ("wide", "min_shared", "min_similarity", "min_baskets"),
    [
        (0, 2, Fraction(0), 1),
        (2, 3, Fraction(0), 1),
        (9, 1, Fraction(0), 1),
        (9, 4, Fraction(3, 10), 7),
    ],
)
def test_finds_all_pairs_meeting_overlap_thresholds(
    spark, wide, min_shared, min_similarity, min_baskets
):
    baskets = generate_baskets(wide)
    basket_counts = Counter(product for basket in baskets for product in basket)
    expected = sorted(
        (a, b, basket_counts[a], basket_counts[b], shared)
        for a, b, shared in expected_ranked_pairs(
            [Counter(basket.keys()) for basket in baskets]
        )
        if shared
        >= max(
            min_shared, min_similarity * (basket_counts[a] + basket_counts[b] - shared)
        )
        and min(basket_counts[a], basket_counts[b]) >= min_baskets
    )
    actual_df = count_shared_baskets(
        make_baskets_df(spark, baskets),
        min_shared,
        min_similarity,
        min_baskets,
        MAX_NARROW_SIZE,
    )
    assert expected
    assert (
        rows(actual_df, "product_a", "product_b", "baskets_a", "baskets_b", "shared")
        == expected
    )


@pytest.mark.parametrize("wide", [0, 1, 3, 12])
def test_top_companions_match_brute_force(spark, wide):
    baskets = generate_baskets(wide)
    companions = defaultdict(list)
    for a, b, frequency in expected_ranked_pairs(baskets):
        companions[a].append((-frequency, b))
        companions[b].append((-frequency, a))
    expected = [
        (product, rank, companion, -neg_frequency)
        for product in sorted(companions)
        for rank, (neg_frequency, companion) in enumerate(
            sorted(companions[product])[:3], start=1
        )
    ]
    assert (
        rows(top_companions(make_baskets_df(spark, baskets), 3, MAX_NARROW_SIZE))
        == expected
    )


def test_full_catalogue_basket_avoids_pair_explosion(spark):
    """Enumerating this basket's five billion pairs would take hours."""
    baskets_df = make_baskets_df(
        spark, [Counter(range(100_000)), Counter([7, 99_999]), Counter([7, 99_999])]
    )
    assert rows(
        count_shared_baskets(baskets_df, 3), "product_a", "product_b", "shared"
    ) == [(7, 99_999, 3)]
    assert collect_tuples(top_pairs(baskets_df, 3)) == [
        (7, 99_999, 3),
        (0, 1, 1),
        (0, 2, 1),
    ]


@pytest.mark.parametrize("leader_count", [2, 32])
def test_top_pairs_are_not_limited_to_best_sellers(spark, leader_count):
    single_product_baskets = [Counter({100: 50}), Counter({101: 50})]
    baskets = [*generate_baskets(2), *single_product_baskets, Counter({200: 9, 201: 9})]
    assert (
        collect_tuples(top_pairs(make_baskets_df(spark, baskets), 5, leader_count))
        == expected_ranked_pairs(baskets)[:5]
    )


def test_frequent_itemsets_meet_absolute_and_relative_support(spark):
    baskets = generate_baskets(0)
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 7)
        for itemset in combinations(sorted(basket), size)
    )
    purchases = [
        (customer, product)
        for customer, basket in enumerate(baskets)
        for product in basket.elements()
    ]
    sales_df = make_sales_df(
        spark,
        [
            (ts("2019-01-01"), *purchase, 1)
            for purchase in [*purchases, (None, 0), (500, None)]
        ],
    )
    actual_df = frequent_product_sets(sales_df, min_buyers=2, min_share=Fraction(3, 80))
    assert rows(actual_df) == sorted(
        (list(itemset), len(itemset), buyers)
        for itemset, buyers in support_counts.items()
        if buyers >= 3
    )


def test_frequent_itemsets_handle_basket_with_1000_frequent_products(spark):
    baskets = [
        Counter(range(1_000)),
        *(Counter([product]) for product in range(1_000)),
        Counter([3, 4, 5]),
    ]
    actual = rows(
        find_frequent_itemsets(make_baskets_df(spark, baskets), min_baskets=2)
    )
    assert actual == [([3, 4], 2), ([3, 4, 5], 2), ([3, 5], 2), ([4, 5], 2)]


def test_multiple_wide_baskets_avoid_pair_explosion(spark):
    """Enumerating the two billion pairs in these ten wholesale baskets would take an hour."""
    baskets_df = make_baskets_df(
        spark, [Counter(range(20_000))] * 10 + [Counter([7, 19_999])]
    )
    companions = rows(top_companions(baskets_df, 2))
    assert len(companions) == 40_000 and companions[-2:] == [
        (19_999, 1, 7, 11),
        (19_999, 2, 0, 10),
    ]


def test_top_companions_match_brute_force_when_wide_baskets_need_deeper_scans(spark):
    rng = Random(8)
    baskets = [Counter(rng.choices(range(120), k=400)) for _ in range(4)]
    top_by_product = {}
    for a, b, frequency in expected_ranked_pairs(baskets):
        for product, companion in ((a, b), (b, a)):
            top_by_product[product] = min(
                top_by_product.get(product, (0, 0)), (-frequency, companion)
            )
    expected = [
        (product, 1, companion, -neg_frequency)
        for product, (neg_frequency, companion) in sorted(top_by_product.items())
    ]
    assert (
        rows(top_companions(make_baskets_df(spark, baskets), 1, MAX_NARROW_SIZE))
        == expected
    )
