"""The dataset manifest against a plain recursive version; all texts are made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridform.llm import manifest

COLUMNS = ["doc_id", "source", "text"]
KIND = "doc_id long, source string, text string, tree string, index int"


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(row):
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][k:k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def proof_of(levels, at):
    out = []
    for level in levels[:-1]:
        first = at // 16 * 16
        out.append(("".join(level[first:at]), "".join(level[at + 1:first + 16])))
        at //= 16
    return out


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, row_digest(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels_over([x[2] for x in sorted(groups[g])]) for g in order]
    over = levels_over([t[-1][0] for t in trees])
    proofs = [(leaf, proof_of(tree, k) + proof_of(over, g)) for g, tree in enumerate(trees) for k, leaf in enumerate(tree[0])]
    return over[-1][0], sorted(proofs)


@pytest.fixture(scope="module")
def rows():
    sizes = {"many": 4500, "full": 256, "few": 17, "é": 3, None: 20, "": 2}
    rows = [(k * 7 % size, group, f"text {k}") for group, size in sizes.items() for k in range(size)]
    return [*rows, (70_000, "lone", "the only one"), (None, "few", "no id"), (3, "few", None), (3, "few", ""), (3, "few", "x" * 50_000), (5, "full", "same"), (5, "full", "same")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], KIND).repartition(5)


@pytest.fixture(scope="module")
def built(docs):
    return manifest.build(docs, COLUMNS)


def test_root_and_proofs_equal_those_of_plain_trees(built, rows):
    root, proofs = expected(rows)
    assert built.root == root
    found = manifest.proofs(built).select("leaf", "proof").collect()
    assert sorted((r.leaf, [tuple(level) for level in r.proof]) for r in found) == proofs


def test_the_log_is_gapless_and_children_come_before_their_node(built):
    by_tree = {}
    for node in built.log.collect():
        by_tree.setdefault(node.tree, []).append(node)
    for nodes in by_tree.values():
        nodes.sort(key=lambda n: n.position)
        assert [n.position for n in nodes] == list(range(len(nodes)))
        waiting = {}
        for node in nodes:
            if node.level:
                assert joined(*waiting.pop(node.level - 1)) == node.hash
            waiting.setdefault(node.level, []).append(node.hash)


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256, 257, 4096, 4097, 70_000])
def test_positions_are_those_of_completion(leaves):
    places, at = {}, 0
    counts = [0] * 8
    for leaf in range(1, leaves + 1):
        level, size = 0, 1
        while True:
            places[level, counts[level]] = at
            counts[level], at = counts[level] + 1, at + 1
            if size >= leaves or leaf % (size * 16) and leaf < leaves:
                break
            level, size = level + 1, size * 16
    for (level, index), place in places.items() if leaves < 5000 else list(places.items())[-3000:]:
        assert manifest.position(level, np.array([index]), np.array([leaves]))[0] == place


def test_audit_finds_changed_and_missing_rows(built, docs):
    now = docs.where("source is null or source <> 'lone'").withColumn(
        "text", F.when((F.col("source") == "many") & (F.col("doc_id") % 1000 == 1), F.lit("changed")).otherwise(F.col("text")))
    found = manifest.audit(built, now, COLUMNS)
    assert found.count() == built.leaves.count()
    wrong = sorted((r.tree, r.doc_id, r.folded_root is None) for r in found.where("not verified").collect())
    assert wrong == [("+lone", 70_000, True)] + [("+many", k, False) for k in (1, 1001, 2001, 3001, 4001)]


def test_a_table_without_rows_has_no_root(spark):
    empty = spark.createDataFrame([], KIND)
    built = manifest.build(empty, COLUMNS)
    assert built.root is None
    assert manifest.audit(built, empty, COLUMNS).count() == 0
