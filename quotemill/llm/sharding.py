"""CRUSH-style sharding over a weighted tree of regions, racks and shards (Weil et al., 2006).

Each level uses weighted rendezvous hashing: every child is scored by a hash of the document id,
scaled by its weight, and the highest score wins. A child's score is independent of its siblings, so
changing one weight only moves documents into or out of that subtree.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.columns import nested_literal, let, hash_to_uniform
from quotemill.llm.frames import compute_stripe_offsets, hash_stripe

LEVELS = ("region", "rack", "shard")

_SHARDS_SCHEMA = "array<struct<id int, weight double>>"
_RACKS_SCHEMA = f"array<struct<id int, weight double, children {_SHARDS_SCHEMA}>>"
_REGIONS_SCHEMA = f"array<struct<id int, weight double, children {_RACKS_SCHEMA}>>"


@dataclass(frozen=True)
class ShardTree:
    """A shard topology with a weight per `(region,)`, `(region, rack)` and `(region, rack, shard)`."""

    weights: Mapping[tuple[int, ...], float]

    def __post_init__(self):
        if (
            len(set(self.shards)) != len(self.shards)
            or min(self.weights.values(), default=0) < 0
        ):
            raise ValueError(
                "Each shard must be in one rack, and no weight can be negative."
            )
        active_nodes = {path for path, weight in self.weights.items() if weight > 0}
        internal_nodes = {path for path in active_nodes if len(path) < len(LEVELS)} | {
            ()
        }
        if not internal_nodes <= {path[:-1] for path in active_nodes}:
            raise ValueError(
                "The tree, and each subtree with a weight, needs a child with one."
            )

    @classmethod
    def of_shards(
        cls, shard_weights: Mapping[tuple[int, int, int], float]
    ) -> "ShardTree":
        """Build a tree in which each rack and region weight is the sum of its shard weights."""
        weights = Counter()
        for path, weight in shard_weights.items():
            weights.update({path[: depth + 1]: weight for depth in range(len(LEVELS))})
        return cls(dict(weights))

    @classmethod
    def even(
        cls, n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
    ) -> "ShardTree":
        """Build a tree of equal-weight shards numbered from 0, filling racks and regions in order."""
        racks = {shard: shard // shards_per_rack for shard in range(n_shards)}
        return cls.of_shards(
            {(r // racks_per_region, r, shard): 1.0 for shard, r in racks.items()}
        )

    @property
    def shards(self) -> list[int]:
        """All shard ids, in ascending order."""
        return sorted(path[-1] for path in self.weights if len(path) == len(LEVELS))

    def with_weight(self, path: tuple[int, ...], weight: float) -> "ShardTree":
        """Change one subtree's weight. Documents move only between it and its siblings."""
        if path not in self.weights:
            raise KeyError(f"The tree has no {path}.")
        return ShardTree({**self.weights, path: weight})

    def with_shard(self, region: int, rack: int, weight: float = 1.0) -> "ShardTree":
        """Add a shard with the next id. No documents move between existing shards.

        Existing racks and regions keep their weights, so the shard only receives documents from
        under its nearest existing ancestor, or from the whole corpus if its region is new. Call
        `rebalanced` later to correct the resulting imbalance.
        """
        path = (region, rack, self.shards[-1] + 1)
        return ShardTree(
            {**ShardTree.of_shards({path: weight}).weights, **self.weights}
        )

    def rebalanced(self) -> "ShardTree":
        """Return a tree with each rack and region weight reset to the sum of its shard weights."""
        return ShardTree.of_shards(
            {p: w for p, w in self.weights.items() if len(p) == len(LEVELS)}
        )

    def place(self, doc_id: Column) -> Column:
        """Return the `region`, `rack` and `shard` assigned to `doc_id`, as a struct."""

        def descend(children: Column, path: list[Column]) -> Column:
            def score_child(child: Column, index: Column) -> Column:
                score = (
                    F.ln(hash_to_uniform(doc_id, *path, child["id"])) / child["weight"]
                )
                return F.struct(score.alias("score"), index.alias("index"))

            def visit_child(child: Column) -> Column:
                ids = [*path, child["id"]]
                if len(ids) < len(LEVELS):
                    return descend(child["children"], ids)
                return F.struct(
                    *(id_.alias(name) for id_, name in zip(ids, LEVELS, strict=True))
                )

            return let(
                F.get(
                    children, F.array_max(F.transform(children, score_child))["index"]
                ),
                visit_child,
            )

        return descend(nested_literal(self._children(()), _REGIONS_SCHEMA), [])

    def _children(self, parent: tuple[int, ...]) -> list[dict]:
        if len(parent) == len(LEVELS):
            return []
        return [
            {"id": path[-1], "weight": weight, "children": self._children(path)}
            for path, weight in self.weights.items()
            if path[:-1] == parent and weight > 0
        ]


def assign_shards(
    docs: DataFrame, tree: ShardTree, ties: Sequence[str] = ("text",)
) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot`, a contiguous zero-based index within the shard.

    The shard depends only on `doc_id`, so texts may be null or of any length, and all null ids go
    to the same shard. Slots are ordered by a hash of the id, with the `ties` columns as tiebreakers;
    duplicate rows get adjacent slots. Each shard is split into stripes that are numbered in
    parallel, avoiding a single task per shard.
    """
    sort_key = F.xxhash64(F.lit("slot"), "doc_id")
    assigned = docs.select(
        F.struct("*").alias("row"),
        sort_key.alias("order"),
        hash_stripe(sort_key, len(tree.shards)),
        F.inline(F.array(tree.place(F.col("doc_id")))),
    )
    stripe_window = Window.partitionBy("shard", "stripe").orderBy(
        "order", *(F.col("row")[name] for name in ("doc_id", *ties))
    )
    ranked = assigned.withColumn("rank", F.row_number().over(stripe_window)).join(
        compute_stripe_offsets(assigned, ["shard"], F.lit(1)), ["shard", "stripe"]
    )
    row = F.col("row")
    for name in LEVELS:
        row = row.withField(name, F.col(name))
    row = row.withField("slot", F.col("base") + F.col("rank") - 1)
    return ranked.select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write Parquet partitioned by region, rack and shard, with each file sorted by slot."""
    assigned = assign_shards(docs, tree).sortWithinPartitions(*LEVELS, "slot")
    assigned.write.partitionBy(*LEVELS).parquet(path)
