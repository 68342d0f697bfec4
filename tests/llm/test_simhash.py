"""SimHash groups against a plain version that compares all pairs; all texts are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridform.llm import simhash

KIND = "doc_id long, text string, fingerprint int, node string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(prints):
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for k, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and root[i] != root[k]:
                root = [root[k] if r == root[i] else r for r in root]
    return root


def groups(nodes, roots):
    out = {}
    for node, root in zip(nodes, roots):
        out.setdefault(root, set()).add(node)
    return {frozenset(g) for g in out.values()}


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    base = [f"w{pick.randrange(500)}" for _ in range(900)]
    near = [" ".join([*base[:k * 40], "New", *base[k * 40 + 1:]]) for k in range(12)]
    return [*enumerate([*near, "a B", "A\tb ", "one word", "ÉtÉ x y"], 100), (None, near[0]), (7, None), (8, ""), (9, " \n\x0b"),
            (10, "x" * 100_000), (11, "same row"), (11, "same row")]


def test_groups_equal_those_of_all_pairs(spark, texts):
    docs = spark.createDataFrame([(*t, 1, "clash") for t in texts], KIND).repartition(3)
    found = sorted(simhash.similar_fingerprints(docs).collect(), key=str)
    prints = [plain_fingerprint(t) for _, t in texts]
    roots = plain_roots(prints)
    least = {r: min(i for (i, _), own in zip(texts, roots) if own == r and i is not None) for r in roots}
    wanted = [(i, f"{p:016x}", least[r]) for (i, _), p, r in zip(texts, prints, roots)]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_a_text_in_pieces_has_the_same_fingerprint(monkeypatch, texts):
    monkeypatch.setattr(simhash, "PIECE", 50)
    for _, text in texts:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("extra_bits", [0, 5, 18])
def test_fingerprints_two_bits_apart_share_an_anchor(extra_bits):
    pick = random.Random(extra_bits)
    prints = [pick.getrandbits(64) for _ in range(2000)]
    moved = [p ^ 1 << a ^ 1 << b for p in prints for a, b in [pick.sample(range(64), 2)]]
    of = [set(zip(*(x.tolist() for x in simhash.anchors_near(np.array(p, np.uint64), extra_bits)))) for p in (prints, moved)]
    assert {row for row, _ in of[0] & of[1]} == set(range(2000))


@pytest.mark.parametrize("crowd", [1000, 3])
def test_links_of_random_and_crowded_fingerprints(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    pick = random.Random(5)
    centres = [pick.getrandbits(64) for _ in range(40)]
    near = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(5))) for c in centres[:8] for _ in range(60)}
    prints = sorted({*centres, *near})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    place = {p: k for k, p in enumerate(signed)}
    roots = list(range(len(prints)))
    for link in links:
        a, b = place[link.a], place[link.b]
        assert (prints[a] ^ prints[b]).bit_count() <= 2
        roots = [roots[a] if r == roots[b] else r for r in roots]
    assert groups(prints, roots) == groups(prints, plain_roots(prints))


def test_a_table_without_rows(spark):
    assert simhash.similar_fingerprints(spark.createDataFrame([], KIND).select("doc_id", F.col("text"))).count() == 0
