"""Tests comparing the generic operators with brute-force results on data with a hot key, nulls and ties."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql.functions import array, desc, lit, spark_partition_id, struct

from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, collect_rows
from tillhouse.functions.draws import UniformSampler
from tillhouse.model import ID, Table
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.graph import (
    sum_subtrees,
    connected_components,
    aggregate_ancestors,
)
from tillhouse.operators.keys import find_duplicates, top_n_per_key
from tillhouse.operators.nesting import nest_in_pages
from tillhouse.operators.ordered import (
    asof_join,
    exact_quantiles,
    add_global_row_number,
    add_running_aggregates,
)
from tillhouse.operators.sampling import sample_parent_keys
from tillhouse.operators.skew import salted_join

pytestmark = pytest.mark.usefixtures("as_if_large")

FACTS = Table.of("facts", id=ID, key=ID, value=ID)
PAIRS = Table.of("pairs", one=ID, other=ID)


def generate_skewed_facts(num_rows: int = 600, seed: int = 0) -> list[tuple]:
    """Generate rows in id order, with key 1 in over half of them and one long run of null values."""
    rng = random.Random(seed)
    keys = [1] * 8 + [None, None, 2, 3, 2**62]
    values = [None, *range(-5, 30)]
    return [
        (n, rng.choice(keys), None if 100 < n < 450 else rng.choice(values))
        for n in range(num_rows)
    ]


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        partition for (partition,) in collect_rows(df.select(spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_global_row_numbers_are_consecutive_regardless_of_partitioning(spark):
    df = make_dataframe(spark, FACTS, generate_skewed_facts())
    for partitioned_df in (df.coalesce(1), df.repartition(7, "value")):
        numbered_df = add_global_row_number(
            partitioned_df, [desc("id")], "number", start=2**62
        )
        assert_rows_equal(
            numbered_df.select("id", "number"),
            [(n, 2**62 + 599 - n) for n in range(600)],
        )
    assert add_global_row_number(df.filter("false"), ["id"], "number").count() == 0


def test_running_aggregates_carry_across_block_boundaries(spark):
    totals, last_values, expected = Counter(), {}, []
    for row_id, key, value in generate_skewed_facts():
        totals[key] += value or 0
        expected.append((row_id, key, value, totals[key], last_values.get(key)))
        if value is not None:
            last_values[key] = value
    result_df = add_running_aggregates(
        make_dataframe(spark, FACTS, generate_skewed_facts()),
        ["key"],
        ["id"],
        {"total": "value"},
        {"before": "value"},
    )
    assert_rows_equal(result_df, expected)


def test_hot_key_is_distributed_across_partitions(spark, configured):
    configured({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(4000).withColumn("key", lit(1))
    assert (
        max_partition_fraction(
            add_running_aggregates(df, ["key"], ["id"], {"total": "id"}).filter(
                "total >= 0"
            )
        )
        < 1 / 8
    )
    counts_df = df.groupBy("key").count()
    assert (
        max_partition_fraction(
            salted_join(df, counts_df, ["key"], "id").filter("count > 0")
        )
        < 1 / 3
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, forward):
    rows = generate_skewed_facts()
    events = generate_skewed_facts(500, seed=1)

    def find_nearest_event_id(key, timestamp):
        candidates = [
            (event_time, event_id)
            for event_id, event_key, event_time in events
            if event_key == key and None not in (key, timestamp, event_time)
        ]
        if forward:
            return min(
                (event for event in candidates if event[0] > timestamp),
                default=(0, None),
            )[1]
        return max(
            (event for event in candidates if event[0] <= timestamp), default=(0, None)
        )[1]

    order_by = ("value", "id")
    joined_df = asof_join(
        make_dataframe(spark, FACTS, rows),
        make_dataframe(spark, FACTS, events),
        ["key"],
        order_by,
        order_by,
        forward,
    )
    assert_rows_equal(
        joined_df.selectExpr("id", "matched.id AS event"),
        [(n, find_nearest_event_id(key, timestamp)) for n, key, timestamp in rows],
    )


def test_exact_quantiles(spark):
    groups = defaultdict(list)
    for _, key, value in generate_skewed_facts():
        if value is not None:
            groups[key].append(value)
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[-(-len(values) * percentile // 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(
            make_dataframe(spark, FACTS, generate_skewed_facts()),
            ["key"],
            "value",
            percentiles,
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = make_dataframe(spark, FACTS, generate_skewed_facts())
    lookup_df = make_dataframe(
        spark, PAIRS, [(1, 10), (3, None), (9, 90), (None, 0)]
    ).toDF("key", "figure")
    assert_rows_equal(
        salted_join(facts_df, lookup_df, ["key"], "id", how),
        facts_df.join(lookup_df, "key", how),
    )


def test_find_duplicates_treats_null_fields_as_equal(spark):
    groups = defaultdict(list)
    for row_id, *dedup_key in generate_skewed_facts():
        groups[tuple(dedup_key)].append(row_id)
    duplicates_df = find_duplicates(
        make_dataframe(spark, FACTS, generate_skewed_facts()),
        struct("key", "value"),
        "id",
    )
    expected = [
        (row_id, ids[0], len(ids)) for ids in groups.values() for row_id in ids[1:]
    ]
    assert_rows_equal(duplicates_df.select("id", "kept_id", "group_size"), expected)


def test_top_n_per_key_limits_rows_before_shuffle(spark, capsys):
    top_n_per_key(
        make_dataframe(spark, FACTS, generate_skewed_facts()), ["key"], ["id"], 3
    ).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_nest_in_pages_preserves_all_elements_in_order(spark):
    ids_by_key = defaultdict(list)
    for row_id, key, _ in generate_skewed_facts():
        ids_by_key[key].append(row_id)
    expected = [
        (key, offset // 50 + 1, ids[offset : offset + 50])
        for key, ids in ids_by_key.items()
        for offset in range(0, len(ids), 50)
    ]
    assert_rows_equal(
        nest_in_pages(
            make_dataframe(spark, FACTS, generate_skewed_facts()),
            ["key"],
            "id",
            "ids",
            50,
        ),
        expected,
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    chain = nodes[:200]
    leaves = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, leaf) for leaf in leaves),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (777, 777),
    ]
    expected = [
        (node, min(component))
        for component in (chain, [*leaves, 2**62], cycle)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(make_dataframe(spark, PAIRS, edges * 2)), expected
    )


def test_ancestor_and_subtree_aggregates_handle_deep_chains_and_cycles(spark):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 19)},
        40: 41,
        41: 42,
        42: 40,
        39: 42,
        38: 39,
        50: 50,
        60: None,
    }
    ancestor_paths = {node: [node] for node in parents}
    for path in ancestor_paths.values():
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
    edges_df = make_dataframe(spark, PAIRS, parents.items()).toDF("node", "parent")

    aggregated_df = aggregate_ancestors(
        edges_df.withColumn("value", array("node")), "concat(value, above)"
    ).filter("parent IS NULL")
    assert_rows_equal(
        aggregated_df,
        [
            (node, None, path)
            for node, path in ancestor_paths.items()
            if parents[path[-1]] is None
        ],
    )
    expected = [
        (
            node,
            sum(
                descendant
                for descendant, path in ancestor_paths.items()
                if node in path
            ),
        )
        for node in parents
    ]
    assert_rows_equal(
        sum_subtrees(edges_df, edges_df.selectExpr("node", "node AS amount")), expected
    )


def test_sum_subtrees_handles_100k_node_cycle(spark):
    edges_df = spark.range(100_000).selectExpr(
        "id AS node", "(id + 1) % 100000 AS parent"
    )
    sums_df = sum_subtrees(edges_df, edges_df.selectExpr("node", "1 AS amount"))
    assert_rows_equal(sums_df.groupBy("amount").count(), [(100_000, 100_000)])


@pytest.mark.parametrize("narrow_size", [0, 4, 100])
def test_basket_counts_are_exact_regardless_of_size_threshold(spark, narrow_size):
    rng = random.Random(3)
    transactions = [
        sorted(rng.sample(range(14), rng.choice([1, 2, 3, 4, 6]))) for _ in range(70)
    ]
    transactions += [list(range(40)), list(range(10, 38)), list(range(25, 36))]
    line_items = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    baskets = Baskets.of(
        make_dataframe(
            spark, PAIRS, line_items + line_items[:30] + [(None, 1), (500, None)]
        ),
        "one",
        "other",
        narrow_size,
    )
    assert baskets.count == len(transactions)

    cooccurrences = defaultdict(list)
    for (item, other_item), support in Counter(
        pair for items in transactions for pair in permutations(items, 2)
    ).items():
        if support >= 2:
            cooccurrences[item].append((-support, other_item))
    expected = [
        (item, other_item, -negated_support, rank)
        for item, counts in cooccurrences.items()
        for rank, (negated_support, other_item) in enumerate(
            sorted(counts)[:3], start=1
        )
    ]
    assert_rows_equal(baskets.top_partners(3), expected)

    itemset_counts = Counter(
        itemset
        for items in transactions
        for size in (2, 3, 4)
        for itemset in combinations(items, size)
    )
    frequent_itemsets_df = baskets.frequent_sets(4)
    assert_rows_equal(
        frequent_itemsets_df,
        [
            (itemset, support)
            for itemset, support in itemset_counts.items()
            if support >= 4
        ],
    )
    assert not frequent_itemsets_df.filter("size(members) > 2").isEmpty()


def test_top_cooccurring_items_in_a_few_large_baskets(spark):
    basket_matrix = np.random.default_rng(0).random((20, 4000)) < 0.5
    cooccurrences = (basket_matrix.T.astype("f4") @ basket_matrix.astype("f4")).astype(
        "i1"
    ) * ~np.eye(4000, dtype=bool)
    expected = [
        (item, other_item, int(cooccurrences[item, other_item]), rank)
        for item, top_items in enumerate(
            np.argsort(-cooccurrences, kind="stable")[:, :5].tolist()
        )
        for rank, other_item in enumerate(top_items, start=1)
        if cooccurrences[item, other_item] >= 2
    ]
    assert_rows_equal(
        Baskets.of(
            make_dataframe(spark, PAIRS, np.argwhere(basket_matrix).tolist()),
            "one",
            "other",
        ).top_partners(5),
        expected,
    )


def test_frequent_itemsets_include_every_subset_of_a_repeated_basket(spark):
    baskets = Baskets.of(
        spark.range(50_000).selectExpr("id DIV 5 AS basket", "id % 5 AS item"),
        "basket",
        "item",
    )
    expected = [
        (itemset, 10_000)
        for size in range(2, 6)
        for itemset in combinations(range(5), size)
    ]
    assert_rows_equal(baskets.frequent_sets(5), expected)


def test_sampled_keys_are_uniform_and_deterministic_despite_gaps(spark):
    parents_df = make_dataframe(
        spark, PAIRS, [(key, None) for key in (-5, 1, 2, 3, 2**62)]
    ).select("one")
    sampled_df = sample_parent_keys(
        spark.range(5000), parents_df, "parent", UniformSampler(42, "id")
    )
    counts = Counter(parent for _, parent in collect_rows(sampled_df))
    assert len(counts) == 5 and all(
        abs(count - 1000) < 5 * (5000 * 0.2 * 0.8) ** 0.5 for count in counts.values()
    )
    assert_rows_equal(
        sample_parent_keys(
            spark.range(5000).repartition(7),
            parents_df.repartition(3),
            "parent",
            UniformSampler(42, "id"),
        ),
        sampled_df,
    )
    assert_rows_equal(
        sample_parent_keys(
            spark.range(1),
            parents_df.filter("false"),
            "parent",
            UniformSampler(42, "id"),
        ),
        [(0, None)],
    )
