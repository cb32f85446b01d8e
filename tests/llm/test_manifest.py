"""Test the manifest against a pure-Python Merkle tree. All row corruption is synthetic."""

from collections import Counter
from hashlib import sha256
from itertools import batched

import pytest

from barmill.llm import manifest, queries
from tests.llm.corpora import make_edge_case_rows, prose

SCHEMA = "doc_id LONG, source STRING, lang STRING, n_chars LONG, text STRING"
COLLIDING_COLUMN_NAMES = (
    "tree digest position size slot parent before after proof root turn part".split()
)
# These languages sort differently in UTF-8 and UTF-16; tree sizes are near powers of the arity.
DOC_COUNT_BY_LANG = {
    None: 2,
    "": 1,
    "de": 8,
    "en": 600,
    "fr": 9,
    "zh": 65,
    "ａ": 1,
    "😀": 3,
    "é": 64,
}


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str], arity: int) -> tuple[str, list[tuple]]:
    """Return the Merkle root of `nodes` and an inclusion proof for each node."""
    if len(nodes) == 1:
        return nodes[0], [()]
    groups = list(batched(nodes, arity))
    root, parent_proofs = tree([digest(*group) for group in groups], arity)
    return root, [
        (("".join(group[:i]), "".join(group[i + 1 :])), *proof)
        for group, proof in zip(groups, parent_proofs, strict=True)
        for i in range(len(group))
    ]


def reference_manifest(rows: list[tuple], arity: int = 8) -> list[tuple]:
    """Return the expected (doc_id, leaf, subroot, root, proof) for each row."""
    langs = sorted(
        {row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())
    )
    partitions = [
        sorted(
            (row[0] is not None, row[0], compute_leaf_hash(row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    subtrees = [
        tree([leaf for *_, leaf in partition], arity) for partition in partitions
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (doc_id, leaf, subroot, root, proof + subroot_proof)
        for partition, (subroot, proofs), subroot_proof in zip(
            partitions, subtrees, subroot_proofs, strict=True
        )
        for (_, doc_id, leaf), proof in zip(partition, proofs, strict=True)
    ]


def reference_verification(rows: list[tuple], copy_rows: list[tuple]) -> list[tuple]:
    """Return the expected output of `queries.verify_copy_against_manifest`, assuming unique ids."""
    copy_hashes = {row[0]: compute_leaf_hash(row) for row in copy_rows}
    results = []
    for doc_id, leaf, subroot, root, proof in reference_manifest(rows):
        node = copy_hashes[doc_id]
        for left_siblings, right_siblings in proof:
            node = digest(left_siblings, node, right_siblings)
        proof_hash = digest(*map("".join, proof))
        results.append((doc_id, leaf, subroot, root, proof_hash, node, node == root))
    return sorted(results)


def table(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", *(f"0 AS {n}" for n in COLLIDING_COLUMN_NAMES)
    )


def count_proof_rows(proofs) -> Counter:
    return Counter((*row[:4], tuple(map(tuple, row.proof))) for row in proofs.collect())


def test_leaves_roots_and_proofs_match_reference(spark):
    langs = (
        lang for lang, doc_count in DOC_COUNT_BY_LANG.items() for _ in range(doc_count)
    )
    rows = [
        (n * 37 % 1009, "web", lang, n, prose(n, 5)) for n, lang in enumerate(langs)
    ]
    rows += [(row[0], None, "odd", None, row[1]) for row in make_edge_case_rows()]
    rows += [(7, "web", "odd", 0, text) for text in ("one text", "another text")]
    assert count_proof_rows(
        manifest.build_manifest(table(spark, rows)).proofs()
    ) == Counter(reference_manifest(rows))


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(n, "web", f"lang{n % 5}", 1, f"text {n}") for n in range(40)] + [
        (None,) * 5
    ] * 1200
    manifest.build_manifest(table(spark, rows), arity=4).write(str(tmp_path))
    saved_manifest = manifest.Manifest.read(spark, str(tmp_path))
    assert saved_manifest.root == reference_manifest(rows, 4)[0][3]

    changed = [(0, "web", "lang0", 1, "Text 0"), (1, "web", "lang2", 1, "text 1")]
    added = [(99, "web", "lang0", 1, "new"), rows[3]]
    results = saved_manifest.verify(
        table(spark, [*changed, *rows[3:], *added])
    ).collect()
    assert sum(row.verified for row in results) == len(rows) - 3
    failed = [row for row in results if not row.verified]
    assert sorted(
        (row.doc_id, bool(row.leaf), bool(row.folded_root)) for row in failed
    ) == [
        (0, True, True),
        (1, True, True),
        (2, True, False),
        (3, False, False),
        (99, False, False),
    ]


@pytest.mark.parametrize("n_rows", [1, 30])
def test_copy_is_verified_with_original_proofs(spark, n_rows):
    rows = [(n, None, "ab"[n % 2], None, f"Text {n}") for n in range(n_rows)]
    copy_rows = [row if row[0] % 3 else (*row[:4], row[4].lower()) for row in rows]
    actual = sorted(
        queries.verify_copy_against_manifest(
            table(spark, rows), table(spark, copy_rows)
        ).collect()
    )
    assert actual == reference_verification(rows, copy_rows)
    assert [row.verified for row in actual] == [n % 3 > 0 for n in range(n_rows)]


def test_empty_input(spark):
    empty_manifest = manifest.build_manifest(table(spark, []))
    assert (empty_manifest.root, empty_manifest.verify(table(spark, [])).collect()) == (
        None,
        [],
    )
