"""Tests for weighted shard assignment, minimal data movement and contiguous slot numbering."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.sharding import ShardTree, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, to_row_multiset, documents

N_IDS = 48_000
TREE = ShardTree.even(24)


def count_shard_moves(spark, before, after):
    """Count the IDs that change shard between two trees, keyed by (source, target) path."""
    path_cols = [
        tree.place(F.col("id")).alias(name)
        for name, tree in (("a", before), ("b", after))
    ]
    counts = spark.range(N_IDS).select(*path_cols).groupBy("a", "b").count().collect()
    return Counter({(tuple(a), tuple(b)): count for a, b, count in counts if a != b})


def assert_contiguous_slots(assigned_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in to_row_multiset(assigned_df, "shard", "slot").elements():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {
        (0, 0, 0): 1,
        (0, 0, 1): 3,
        (0, 1, 2): 2,
        (1, 2, 3): 6,
        (1, 2, 4): 0,
        (2, 3, 5): 0,
    }
    paths_df = spark.range(N_IDS).select(
        ShardTree.of_shards(weights).place(F.col("id")).alias("p")
    )
    expected = {path: N_IDS * weight / 12 for path, weight in weights.items() if weight}
    assert dict(to_row_multiset(paths_df, "p.*")) == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize(
    ("region", "rack", "givers", "share"),
    [(2, 6, 24, 1 / 25), (1, 6, 12, 1 / 26), (0, 1, 4, 1 / 30)],
)
def test_adding_shard_moves_rows_only_to_new_shard(spark, region, rack, givers, share):
    moves = count_shard_moves(spark, TREE, TREE.with_shard(region, rack))
    assert {target for _, target in moves} == {(region, rack, 24)}
    assert len(moves) == givers
    assert moves.total() == pytest.approx(N_IDS * share, rel=0.08)


@pytest.mark.parametrize(
    ("path", "weight"), [((0, 1, 5), 0), ((0, 1, 5), 3), ((1, 4), 2)]
)
def test_weight_change_moves_rows_only_between_subtree_and_siblings(
    spark, path, weight
):
    moves = count_shard_moves(spark, TREE, TREE.with_weight(path, weight))
    is_increase = weight > TREE.weights[path]
    depth = len(path)
    assert moves and all(pair[is_increase][:depth] == path for pair in moves)
    assert all(pair[not is_increase][: depth - 1] == path[:-1] for pair in moves)


def test_tree_rebalances_weights_and_rejects_invalid_shards():
    assert TREE.with_shard(0, 1).rebalanced().weights[0, 1] == 5
    for shards in (
        {},
        {(0, 0, 0): 0},
        {(0, 0, 0): 1, (0, 1, 0): 1},
        {(0, 0, 0): 2, (0, 0, 1): -1},
    ):
        with pytest.raises(ValueError):
            ShardTree.of_shards(shards)


def test_slots_are_contiguous_and_independent_of_partitioning(
    spark, like_a_cluster, tmp_path
):
    docs = documents(
        spark, [(n, "copy" if n % 3 else f"text {n}") for n in range(5000)]
    )
    assigned_df = assign_shards(docs, TREE)
    assert_contiguous_slots(assigned_df)
    write_shards(docs.repartition(3), TREE, f"{tmp_path}/shards")
    assert to_row_multiset(
        spark.read.parquet(f"{tmp_path}/shards"), *assigned_df.columns
    ) == to_row_multiset(assigned_df)


def test_edge_case_rows(odd_docs):
    assigned_df = assign_shards(odd_docs.withColumn("slot", F.lit("stale")), TREE)
    assert assigned_df.columns == [*odd_docs.columns, "slot", "region", "rack", "shard"]
    assert to_row_multiset(assigned_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert len(to_row_multiset(assigned_df, "doc_id", "shard")) == len(
        dict(EDGE_CASE_ROWS)
    )
    assert_contiguous_slots(assigned_df)


def test_empty_input(no_docs):
    assert assign_shards(no_docs, TREE).isEmpty()


def test_query_returns_sizes_checksums_and_grown_shard(spark, tmp_path):
    rows = [(0, None), (1, "é"), *((n, "123456789") for n in range(2, 1000))]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.shard_assignments(spark, str(tmp_path))
    expected = {
        (8, 0, "key"): 1,
        (10, 0x0E048D3E, "key"): 1,
        (17, 0xCBF43926, "key"): 998,
    }
    assert to_row_multiset(result, "size", "text_crc32", "law") == expected
    pairs = to_row_multiset(result, "shard", "grown_shard")
    assert {shard for shard, _ in pairs} == set(range(24))
    assert {grown_shard for shard, grown_shard in pairs if grown_shard != shard} == {24}
    assert_contiguous_slots(result)
