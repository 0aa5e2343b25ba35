"""Compare the generic operators with brute-force results in a session with broadcast joins disabled."""

from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate, pairwise, product
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

from guildhall.functions.dates import date_literal, timestamp_literal
from guildhall.operators import components
from guildhall.operators.components import connected_components
from guildhall.operators.constraints import (
    ConstraintError,
    validate_constraints,
    have_same_rows,
)
from guildhall.operators.frames import create_local_df
from guildhall.operators.fuzzy import edit_distance_join
from guildhall.operators.joins import Lookup, join, join_lookups
from guildhall.operators.merge import upsert
from guildhall.operators.numbering import (
    with_running_totals,
    with_row_number_and_lag,
    values_at_ranks,
    with_new_ids,
)
from guildhall.operators.prefilter import prefilter_by_keys, sparse_join
from guildhall.schemas import CUSTOMER, DATE, LONG, PRICE, TIMESTAMP, TEXT, layout
from tests.support import values


@pytest.fixture
def skewed(cluster_like):
    """Return a skewed DataFrame in which key 7 and the null key each account for a third of the rows."""
    return cluster_like.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


def test_literals_are_independent_of_time_zone(cluster_like):
    # The timestamp falls in the spring DST gap of the session time zone.
    min_date = date(1, 1, 1)
    timestamp = datetime(2024, 3, 10, 2, 30)
    row = ("it's \\ a\nname", 2**40, Decimal("-0.05"), min_date, timestamp)
    schema = layout(text=TEXT, number=LONG, price=PRICE, day=DATE, stamp=TIMESTAMP)
    assert values(create_local_df(cluster_like, schema, [row])) == [row]
    assert values(
        cluster_like.range(1).select(
            date_literal(min_date), timestamp_literal(timestamp)
        )
    ) == [(min_date, timestamp)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_plain_join(cluster_like, skewed, how, nulls_match):
    lookup_df = cluster_like.range(4000).selectExpr(
        "nullif(id DIV 2, 0) AS key", "id AS payload"
    )
    salted_df = join_lookups(skewed, Lookup(lookup_df, ["key"], how, nulls_match))
    assert values(salted_df) == values(
        join(skewed, lookup_df, ["key"], how, nulls_match)
    )


def test_hot_key_is_spread_across_partitions(cluster_like):
    df = cluster_like.range(9000).selectExpr("id", "IF(id % 10 = 0, id, 7) AS key")
    joined_df = join_lookups(
        df, Lookup(cluster_like.range(9000).selectExpr("id + 0 AS key"), ["key"])
    )
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(values(partition_sizes_df, "count")) < (9000 * 0.6,)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join(cluster_like, skewed, how):
    lookup_df = cluster_like.range(40).selectExpr(
        "int(nullif(id DIV 2, 0)) AS key", "id AS payload"
    )
    columns = skewed.join(lookup_df, "key", how).columns
    assert values(sparse_join(skewed, lookup_df, ["key"], how), *columns) == values(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(1 << 21, 10), (4, 9000)], ids=["roomy", "overfull"]
)
def test_prefilter_has_no_false_negatives(
    cluster_like, monkeypatch, words, most_strangers
):
    monkeypatch.setattr("guildhall.operators.prefilter._WORDS", words)
    df = cluster_like.range(10_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("coalesce(key, 0) % 10 = 0")
    candidate_keys = set(values(prefilter_by_keys(df, keys_df, ["key"])))
    assert (
        candidate_keys >= set(values(keys_df))
        and len(candidate_keys) <= 1000 + most_strangers
    )


def test_new_ids_are_unique_and_independent_of_row_order(cluster_like):
    df = cluster_like.range(100, 2000).selectExpr("id AS key")
    rows_with_ids = values(with_new_ids(df, "id", 500, ["key"]))
    new_ids = {new_id for _, new_id in rows_with_ids}
    assert len(new_ids) == 1900 and 500 < min(new_ids) and max(new_ids) < 500 + 2 * 1900
    assert rows_with_ids == values(with_new_ids(df.repartition(5), "id", 500, ["key"]))


def test_upsert_preserves_existing_ids_and_updates_all_hot_key_rows(cluster_like):
    def make_customers(id_range, address):
        return cluster_like.range(*id_range).selectExpr(
            "id AS customer_id",
            "string(IF(id % 3 = 0, 0, id)) AS customer_name",
            f"'{address}' AS customer_address",
            "date(NULL) AS customer_birthday",
            "'shared@mail.test' AS customer_email",
            "TIMESTAMP_NTZ '2024-01-01' AS load_dttm",
        )

    source_df = make_customers((8998, 9003), "new").select(*CUSTOMER.columns)
    upserted_df, unchanged_df = upsert(
        make_customers((0, 9000), "old"),
        source_df,
        CUSTOMER,
        20_000,
        datetime(2025, 1, 1),
    )
    merged_df = upserted_df.unionByName(unchanged_df.withColumn("action", lit("keep")))
    rows = values(merged_df, "customer_id", "customer_address", "action")
    updated_ids = {*range(0, 9000, 3), 8998, 8999}
    expected = [
        (n, "new", "update") if n in updated_ids else (n, "old", "keep")
        for n in range(9000)
    ]
    assert rows[:9000] == expected
    assert [(new_id > 20_000, action) for new_id, _, action in rows[9000:]] == [
        (True, "insert")
    ] * 2


def test_running_totals_continue_across_range_partitions(cluster_like):
    df = cluster_like.range(1000).selectExpr(
        "-id AS key", "CAST(id % 7 - 2.5 AS DECIMAL(9, 2)) AS amount"
    )
    measures = {"place": lit(1), "so_far": col("amount")}
    running_totals_df, grand_totals = with_running_totals(df, ["key"], measures)
    expected = list(enumerate(accumulate(amount for _, amount in values(df)), start=1))
    assert [
        row[1:] for row in values(running_totals_df, "key", "place", "so_far")
    ] == expected
    assert tuple(grand_totals.values()) == expected[-1]


def test_row_number_and_lag_handle_groups_spanning_range_partitions(cluster_like):
    df = cluster_like.range(1000).selectExpr(
        "IF(id % 8 > 0, 20, id % 40) AS team", "id"
    )
    window = "OVER (PARTITION BY team ORDER BY id)"
    expected = values(df, "*", f"row_number() {window}", f"lag(id) {window}")
    assert values(with_row_number_and_lag(df, ["team"], ["id"], "id")) == expected


def test_values_at_ranks_are_exact_with_ties(cluster_like):
    actual = values_at_ranks(
        cluster_like.range(100), [expr("id DIV 10"), -col("id")], [1, 10, 11, 100]
    )
    assert actual == [[0, 0, 1, 9], [-99, -90, -89, 0]]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (-1, -2),
        (-2, -1),
        (-9, -9),
    ]
    labels_df = connected_components(
        create_local_df(spark, layout(node=LONG, other=LONG), edges)
    )
    nodes_by_component = {}
    for node, component in labels_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        list(range(300)),
        list(range(1000, 1100)),
    ]


def test_large_star_graph_converges_within_three_iterations(spark, monkeypatch):
    seeds, contract = [], components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda graph, seed: seeds.append(seed) or contract(graph, seed),
    )
    labels_df = connected_components(
        spark.range(20_000).selectExpr("id AS node", "15000L AS other")
    )
    assert [size for _, size in labels_df.groupBy("component").count().collect()] == [
        20_000
    ]
    assert len(seeds) <= 3


def _edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    # Synthetic, deliberate misspellings: all very short strings, plus random edits of longer ones.
    rng, alphabet = Random(limit), "aя😀 "
    texts = {
        "".join(chars) for size in range(4) for chars in product("aя", repeat=size)
    }
    for size, _ in product((5, 6, 9, 14, 31), range(40)):
        text = "".join(Random(size).choices(alphabet, k=size))
        for pos in rng.choices(range(size + 1), k=rng.randint(0, 2)):
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    left_df = create_local_df(
        spark, layout(block=LONG, a=TEXT), [(1, text) for text in texts] + [(2, "a")]
    )
    right_df = create_local_df(
        spark, layout(block=LONG, b=TEXT), [(1, text) for text in texts]
    )
    distances = (
        (a, b, _edit_distance(a, b))
        for a, b in product(texts, texts)
        if abs(len(a) - len(b)) < 3
    )
    matches_df = edit_distance_join(left_df, right_df, ["block"], ("a", "b"), limit)
    assert values(matches_df, "a", "b", "distance") == sorted(
        pair for pair in distances if pair[2] <= limit
    )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(1, "a"), (1, "b")], "repeats"),
        ([(1, "a"), (2, None)], "name is null"),
        ([(None, "a")], "id is null"),
    ],
)
def test_constraint_error_describes_violation(spark, rows, complaint):
    with pytest.raises(ConstraintError, match=complaint):
        validate_constraints(
            create_local_df(spark, layout(id=LONG, name=TEXT), rows), ["id"], ["name"]
        )


def test_have_same_rows_counts_duplicates_and_nulls(spark):
    def make_df(*numbers):
        return create_local_df(spark, layout(n=LONG), [(number,) for number in numbers])

    assert have_same_rows(make_df(1, None, 1), make_df(None, 1, 1))
    assert not have_same_rows(make_df(1, None, 1), make_df(None, None, 1))
