"""Merkle manifest of a dataset: one root hash for all rows and a short inclusion proof per row.

Each partition of the dataset, such as a language, has a tree over its rows in id order, and a top
tree combines the partition subroots. Each level is a table of numbered nodes. Siblings are found
with lag and lead at fixed offsets over windows of a few sibling groups, masked by the node's slot
and the group's size, and the first child in each group computes the parent hash. Proofs are then
propagated down one level at a time, so that each node is joined only to its own children.

All digests are SHA-256 and are concatenated as lower-case hexadecimal strings.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
)

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.llm.skew import with_row_number_per_key, join_group_values
from barmill.operators.keyed import hint_shuffle_join
from barmill.operators.ranking import numbered
from barmill.runtime import materialize, materialize_with_metrics
from barmill.sources.folders import Folder

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLING_GROUPS_PER_BLOCK = 8
PROOF_SCHEMA = "ARRAY<STRUCT<before: STRING, after: STRING>>"

_SETTINGS_FILE = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """The `levels` of the partition trees and the `top_levels` above them, both ordered bottom-up.

    Each node has a `tree`, a zero-based `position`, the `size` of its level in that tree and a
    `digest`.
    """

    fields: Sequence[str]
    arity: int
    levels: list[DataFrame]
    top_levels: list[DataFrame]

    @property
    def root(self) -> str | None:
        """The root digest of the dataset, or None if it is empty."""
        root_row = self.top_levels[-1].first()
        return root_row and root_row.digest

    def proofs(self) -> DataFrame:
        """Return doc_id, leaf, subroot, root and proof for each row of the dataset.

        A proof has one step per level, with the concatenated sibling digests `before` and `after`
        the node.
        """
        return self._proven(self.levels[0]).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the `proofs` with each row's `folded_root`, recomputed from `docs`, and `verified`.

        A row missing from `docs` has a null `folded_root`, and a row found only in `docs` has just
        its id; both fail verification. Rows that share an id are paired in leaf digest order, so a
        change to one of them may also cause others to fail.
        """

        def add_row_number_per_id(leaves: DataFrame) -> DataFrame:
            keyed = with_expr_columns(leaves, id_text="coalesce(string(doc_id), '')")
            return with_row_number_per_key(keyed, ["id_text"], ["digest"], "turn")

        current_leaves = add_row_number_per_id(
            materialize(_build_leaves(docs, self.fields))
        )
        current_leaves = current_leaves.withColumnRenamed("digest", "presented").drop(
            "doc_id"
        )
        joined = add_row_number_per_id(self.levels[0]).join(
            hint_shuffle_join(current_leaves), ["id_text", "turn"], "full"
        )
        joined = materialize(
            with_expr_columns(joined, doc_id="bigint(nullif(id_text, ''))")
        )
        manifest_rows = self._proven(joined.where("digest IS NOT NULL")).select(
            *("doc_id", "leaf", "subroot", "root", "proof"),
            compute_root_from_proof(col("presented"), col("proof")).alias(
                "folded_root"
            ),
        )
        unmatched_rows = joined.where("digest IS NULL").select("doc_id")
        rows = manifest_rows.unionByName(unmatched_rows, allowMissingColumns=True)
        return with_expr_columns(rows, verified="(folded_root = root) IS TRUE")

    def write(self, path: str) -> None:
        """Write all nodes to a new folder, then write the settings file as the completion marker."""
        tiers = {"levels": self.levels, "top_levels": self.top_levels}
        for tier, levels in tiers.items():
            for height, nodes in enumerate(levels):
                nodes.write.parquet(f"{path}/{tier}/{height}")
        heights = {tier: len(levels) for tier, levels in tiers.items()}
        settings = {
            "fields": list(self.fields),
            "arity": self.arity,
            "heights": heights,
        }
        Folder(self.levels[0].sparkSession, path).write_text(
            _SETTINGS_FILE, json.dumps(settings)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a manifest saved by `write`."""
        settings = json.loads(Folder(spark, path).read_text(_SETTINGS_FILE))
        tiers = {
            tier: [
                spark.read.parquet(f"{path}/{tier}/{height}")
                for height in range(n_levels)
            ]
            for tier, n_levels in settings.pop("heights").items()
        }
        return cls(**settings, **tiers)

    def _proven(self, leaves: DataFrame) -> DataFrame:
        """Add `leaf`, `subroot`, `root` and `proof` to the full set of leaves, keeping extra columns."""
        root = with_expr_columns(
            self.top_levels[-1], root="digest", proof=f"CAST(array() AS {PROOF_SCHEMA})"
        )
        subroots = _propagate_proofs(root, self.top_levels[:-1], self.arity, "root")
        subroots = with_expr_columns(
            subroots, tree="part", position="0L", subroot="digest"
        )
        lower_levels = [leaves, *self.levels[1:-1]]
        return with_expr_columns(
            _propagate_proofs(subroots, lower_levels, self.arity, "root", "subroot"),
            leaf="digest",
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    partition_col: str = "lang",
    arity: int = 8,
) -> Manifest:
    """Build a manifest over the `fields` of all rows, with one tree per value of `partition_col`.

    Until a tree has a single node, each group of `arity` consecutive nodes is hashed into a parent,
    as is any smaller final group, even of one node. A tree with one leaf uses it as its subroot.
    The subroots are ordered by the UTF-8 bytes of `partition_col`, nulls first, and are hashed into
    the root in the same way.

    Every row becomes a leaf, including duplicates, and rows with a null id sort first. Rows that
    share an id are ordered by leaf digest. Null and empty texts hash differently, texts are never
    truncated, and other columns are ignored. An empty dataset has no root.
    """
    if arity < 2:
        raise ValueError("a node needs room for at least two children")
    tree_key = coalesce(
        concat(lit("="), col(partition_col).cast("string")), lit("")
    ).alias("tree")
    levels = _build_tree_levels(
        materialize(_build_leaves(docs, fields, tree_key)), ["doc_id", "digest"], arity
    )
    subroots = levels[-1].select("digest", *aliased_columns(part="tree", tree="''"))
    return Manifest(
        fields, arity, levels, _build_tree_levels(subroots, ["part"], arity)
    )


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Hash the fields, encoding each as `<byte length>:<text>`, or as `-` if null."""
    values = (col(field).cast("string") for field in fields)
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def _build_leaves(
    docs: DataFrame, fields: Sequence[str], *extra_cols: Column
) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), leaf_digest(fields).alias("digest"), *extra_cols
    )


def _build_tree_levels(
    leaves: DataFrame, order_by: list[str], arity: int
) -> list[DataFrame]:
    """Return the numbered leaves and at least one parent level, ending with one node per tree.

    A tree already reduced to one node carries it up unchanged, so all trees have the same height.
    """
    tree_sizes, metrics = materialize_with_metrics(
        leaves.groupBy("tree").agg(*aliased_columns(size="count(*)")),
        n_trees="count(*)",
        largest="coalesce(max(size), 0)",
    )
    indexed_leaves = numbered(leaves, ["tree"], order_by, "position", sql_type="BIGINT")
    indexed_leaves = with_expr_columns(indexed_leaves, position="position - 1")
    levels = [
        materialize(
            join_group_values(
                indexed_leaves, tree_sizes, ["tree"], metrics["n_trees"], "position"
            )
        )
    ]
    while len(levels) == 1 or arity ** (len(levels) - 1) < metrics["largest"]:
        first_children = _with_siblings(levels[-1], arity).where("slot = 0")
        parent_cols = aliased_columns(
            position="parent",
            size=f"(size + {arity - 1}) DIV {arity}",
            digest="IF(size = 1, digest, sha2(concat(digest, after), 256))",
        )
        levels.append(materialize(first_children.select("tree", *parent_cols)))
    return levels


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add each node's `parent`, its `slot` among its siblings, and their digests `before` and `after`."""
    window_spec = f"PARTITION BY tree, position DIV {arity * SIBLING_GROUPS_PER_BLOCK} ORDER BY position"
    offsets = range(1, arity)
    lag_exprs = (
        f"IF(slot >= {n}, lag(digest, {n}) OVER ({window_spec}), '')"
        for n in reversed(offsets)
    )
    lead_exprs = (
        f"IF(slot + {n} < run_length, lead(digest, {n}) OVER ({window_spec}), '')"
        for n in offsets
    )
    with_slots = with_expr_columns(
        nodes,
        parent=f"position DIV {arity}",
        slot=f"position % {arity}",
        run_length=f"least(size - position + position % {arity}, {arity})",
    )
    return with_expr_columns(
        with_slots, before=" || ".join(lag_exprs), after=" || ".join(lead_exprs)
    )


def _propagate_proofs(
    roots: DataFrame, levels: list[DataFrame], arity: int, *passthrough_cols: str
) -> DataFrame:
    """Extend the `proof` of `roots` down through `levels` and return the lowest level."""
    proofs = roots
    for nodes in reversed(levels):
        parents = proofs.select(
            "tree", col("position").alias("parent"), "proof", *passthrough_cols
        )
        children = _with_siblings(nodes, arity).join(
            hint_shuffle_join(parents), ["tree", "parent"]
        )
        proofs = with_expr_columns(
            children, proof="IF(size = 1, proof, array(struct(before, after)) || proof)"
        )
    return proofs
