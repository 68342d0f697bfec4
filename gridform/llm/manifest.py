"""A signed-off state of a dataset: a Merkle tree over its rows, with a proof for every row.

Each group of rows (a source) has a tree of its own, and a tree over their roots joins them. All trees are written as one
append log in postorder: a node is written as soon as its last child is. Every builder takes a run of leaves that is aligned to a whole subtree, so
builders never wait for each other. A node's place in the log follows from the sizes of the subtrees before
it alone, so the siblings that prove a row are addressed without pointers.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.tables import stored
from gridform.session import equip_workers

#: Children of a node.
FAN = 16
#: Levels that one builder completes, and the leaves under them.
LEVELS = 3
ALIGNED = FAN ** LEVELS
HEX = 64
PROOF_TYPE = "array<struct<left:string,right:string>>"


class Manifest(NamedTuple):
    leaves: DataFrame  # doc_id, tree, index, leaf
    log: DataFrame  # tree, position, level, index, n_leaves, hash; the tree over all others has no name
    roots: DataFrame  # tree, n_leaves, rank (leaf number in the tree over all), subroot
    root: str | None  # of the whole dataset; none without rows


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values in order, each with its length in bytes before it, so that no two rows read alike; a null is ``-``."""
    values = [F.col(c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def position(level: int, index, leaves):
    """Place in the postorder log of node ``index`` on ``level`` of a tree over ``leaves`` rows.

    Before it come all nodes that end before its last leaf, and those below it."""
    end = np.minimum((index + 1) * FAN ** level, leaves)
    place, size = np.zeros_like(end) - 1, 1
    for at in range(16):
        place = place + (-(-end // size) if at <= level else (end - 1) // size)
        size *= FAN
        if at >= level and size > np.max(leaves, initial=0):
            break
    return place


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``index`` within their ``tree`` by ``order``, and the tree's ``n_leaves``.

    Rows are sorted across all partitions, so a tree may have any number of them."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranged.select("*", F.monotonically_increasing_id().alias("_at")), "ordered-rows")
    part = F.shiftright("_at", 33).alias("_part")
    parts = placed.groupBy("tree", part).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.select("tree", "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"),
                                F.sum("_rows").over(tree).alias("n_leaves")), "runs")
    joined = placed.withColumn("_part", F.shiftright("_at", 33)).join(parts, ["tree", "_part"])
    return joined.withColumn("index", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_part", "_first", "_before")


def completed(hashes: list[str], depth: int) -> list[tuple[int, int, str]]:
    """Nodes (level, number among the level's, hash) over ``hashes`` in the order in which they are complete, ``depth`` levels up."""
    waiting: list[list[str]] = [[] for _ in range(depth + 1)]
    counts, out = [0] * (depth + 1), []
    for at, leaf in enumerate(hashes):
        node, level, last = leaf, 0, at == len(hashes) - 1
        while True:
            out.append((level, counts[level], node))
            counts[level] += 1
            waiting[level].append(node)
            if level == depth or len(waiting[level]) < FAN and not last:
                break
            node = sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level].clear()
            level += 1
    return out


def _tops(leaves: np.ndarray) -> np.ndarray:
    """The level of the root of trees over so many leaves."""
    top, size = np.zeros(len(leaves), np.int64), 1
    while (more := leaves > size).any():
        top += more
        size *= FAN
    return top


def _runs(table: pa.Table, block: np.ndarray) -> list[tuple[int, int]]:
    """Rows from and up to which tree and block stay the same."""
    tree = table.column("tree").combine_chunks().dictionary_encode()
    codes = (tree.combine_chunks() if isinstance(tree, pa.ChunkedArray) else tree).indices.to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (block[1:] != block[:-1]), [True]])) if len(block) else []
    return list(zip(edges[:-1].tolist(), edges[1:].tolist())) if len(block) else []


def _bundle(rows: int, block: Column) -> Column:
    """Deals ``rows`` nodes to groups: blocks of large trees stay alone, small trees travel together."""
    groups = 1 + rows // ALIGNED
    return F.when(F.col("n_leaves") > ALIGNED // 4, F.xxhash64("tree", block)).otherwise(F.pmod(F.xxhash64("tree"), F.lit(groups)))


def _builder(base: int):
    """Builds the next levels over nodes of level ``base``, whole blocks at a time."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tree", "ascending"), ("index", "ascending")])
        index, leaves, hashes = (table.column(c).to_numpy() for c in ("index", "n_leaves", "hash"))
        tops, rows = _tops(leaves), []
        for a, b in _runs(table, index // ALIGNED):
            nodes = completed(hashes[a:b].tolist(), min(LEVELS, int(tops[a]) - base))
            first = int(index[a])
            rows += [(a, base + level, first // FAN ** level + k, node) for level, k, node in nodes if base == 0 or level]
        row, level, number, node = zip(*rows) if rows else [()] * 4
        row, level, number = (np.array(x, np.int64) for x in (row, level, number))
        size, place = leaves[row], np.zeros(len(row), np.int64)
        for at in np.unique(level).tolist():
            place[level == at] = position(at, number[level == at], size[level == at])
        return pa.table({"tree": table.column("tree").take(pa.array(row)), "position": place, "level": pa.array(level, pa.int32()),
                         "index": number, "n_leaves": size, "hash": pa.array(node, pa.string())})

    return build


def append_log(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree``, ``index``, ``n_leaves``, ``hash``), the leaves included.

    Returns ``tree``, ``position``, ``level``, ``index``, ``n_leaves`` and ``hash``."""
    logs, nodes, base = [], leaves.select("tree", "index", "n_leaves", "hash"), 0
    while base == 0 or not nodes.isEmpty():
        bundled = nodes.withColumn("_bundle", _bundle(nodes.count(), F.floor(F.col("index") / ALIGNED)))
        log = stored(bundled.groupBy("_bundle").applyInArrow(
            _builder(base), "tree string, position long, level int, index long, n_leaves long, hash string"), "log")
        logs.append(log)
        base += LEVELS
        nodes = log.where((F.col("level") == base) & (F.col("n_leaves") > FAN ** base)).drop("position", "level")
    return reduce(DataFrame.unionByName, logs)


def root_level(leaves: Column) -> Column:
    """The lowest level on which a tree over so many leaves has one node."""
    return reduce(lambda above, level: F.when(leaves <= FAN ** level, level).otherwise(above), range(14, -1, -1), F.lit(15))


def build(docs: DataFrame, columns: list[str], group: str = "source") -> Manifest:
    """The manifest of ``docs`` (``doc_id``, ``group`` and ``columns``).

    A group's leaves are its rows' digests, ordered by ``doc_id`` and among equal ids by digest; rows without an id come first.
    Rows without a group have a tree of their own, the first one. Every sixteen neighbours become one node until one is left; the groups'
    roots, in the order of the groups' bytes, are joined in the same way. Repeated rows are leaves of their own. Other columns are ignored."""
    equip_workers(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("-")).alias("tree")
    digests = docs.select("doc_id", tree, F.col(group).isNotNull().alias("named"), row_digest(columns).alias("leaf"))
    leaves = numbered(digests, ["doc_id", "leaf"])
    leaves = stored(leaves.select("doc_id", "tree", "named", "index", "n_leaves", "leaf"), "leaves")
    log = append_log(leaves.withColumnRenamed("leaf", "hash"))
    tops = log.where(F.col("level") == root_level(F.col("n_leaves"))).select("tree", "n_leaves", F.col("hash").alias("subroot"))
    tops = tops.select(F.col("tree").alias("group"), F.col("n_leaves").alias("size"), "subroot", F.lit("").alias("tree"),
                       (F.substring("tree", 1, 1) == "+").alias("named"))
    roots = stored(numbered(tops, ["named", "group"]), "roots")
    over = append_log(roots.select("tree", "index", "n_leaves", F.col("subroot").alias("hash")))
    top = over.where(F.col("level") == root_level(F.col("n_leaves"))).first()
    roots = roots.select(F.col("group").alias("tree"), F.col("size").alias("n_leaves"), F.col("index").alias("rank"), "subroot")
    return Manifest(leaves.drop("named"), log.unionByName(over), roots, top and top["hash"])


def _paths(log: DataFrame, above: DataFrame | None = None, carried: DataFrame | None = None) -> DataFrame:
    """``tree``, ``index``, ``hash`` and ``proof`` of all leaves in ``log``; ``above`` has each tree's proof from its root on.

    ``carried`` (``tree``, ``index`` and others) has columns to return with the leaves: they travel with the digests, as proofs are long."""
    equip_workers(log.sparkSession)
    highest = log.agg(F.max("level")).first()[0] or 0
    proofs = above
    for base in range(highest // LEVELS * LEVELS, -1, -LEVELS):
        block = F.floor(F.col("index") * F.pow(F.lit(FAN), F.col("level") - base) / ALIGNED).cast("long")
        nodes = log.where(F.col("level").between(base, base + LEVELS - 1)).select("*", block.alias("block"))
        rows, extra = nodes.count(), []
        if base == 0 and carried is not None:
            extra = [f for f in carried.schema if f.name not in ("tree", "index")]
            own = carried.withColumnRenamed("index", "_leaf_index")
            nodes = nodes.withColumn("_leaf_index", F.when(F.col("level") == 0, F.col("index"))).join(own, ["tree", "_leaf_index"], "left").drop("_leaf_index")
        if proofs is None:
            nodes = nodes.withColumn("above", F.lit(None).cast(PROOF_TYPE))
        else:
            # One row of each block brings the proof of its root, or of the tree's if it ends below.
            first = F.when((F.col("level") == base) & (F.col("index") % ALIGNED == 0), F.col("block"))
            known = proofs.select("tree", F.col("index").alias("_first"), F.col("proof").alias("above"))
            nodes = nodes.withColumn("_first", first).join(known, ["tree", "_first"], "left").drop("_first")

        names = ["tree", "index", "hash", *(f.name for f in extra)]

        bundled = nodes.withColumn("_bundle", _bundle(rows, F.col("block")))
        kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in extra)
        found = bundled.groupBy("_bundle").applyInArrow(
            _extractor(base, names), f"tree string, index long, hash string, {kinds}proof {PROOF_TYPE}")
        if base == 0:
            return found
        # Trees without a node on this level hand on what lies above them.
        proofs = stored(found if proofs is None else found.unionByName(
            proofs.select("tree", "index", F.lit(None).cast("string").alias("hash"), "proof").join(found.select("tree").distinct(), "tree", "left_anti")), "paths")
    return proofs


def _extractor(base: int, names: list[str]):
    return lambda table: _extracted(table.sort_by([(c, "ascending") for c in ("tree", "block", "position")]), base, names)


def _extracted(table: pa.Table, base: int, names: list[str]) -> pa.Table:
    """Columns ``names`` and proofs of the lowest nodes in ``table``, whose rows are sorted by tree, block and position."""
    place, leaves, index, level, block = (table.column(c).to_numpy() for c in ("position", "n_leaves", "index", "level", "block"))
    hashes, above = table.column("hash"), table.column("above")
    rows, sizes, left, right = [], [], [], []
    for a, b in _runs(table, block):
        n, first = int(leaves[a]), int(block[a]) * ALIGNED
        top = int(_tops(leaves[a:a + 1])[0])
        text = hashes.slice(a, b - a).to_pylist()
        runs = []
        for up in range(min(LEVELS, top - base)):
            least = first // FAN ** up
            last = min(least + ALIGNED // FAN ** up, -(-n // FAN ** (base + up)))
            wanted = position(base + up, np.arange(least, last), np.full(last - least, n))
            at = np.searchsorted(place[a:b], wanted).tolist()
            runs.append([("".join([text[i] for i in at[k:k + FAN]])) for k in range(0, len(at), FAN)])
        lowest = a + np.flatnonzero(level[a:b] == base)
        with_above = next((above[int(i)].as_py() for i in lowest if above[int(i)].is_valid), None) or []
        over = [x["left"] for x in with_above], [x["right"] for x in with_above]
        for row in lowest.tolist():
            own = int(index[row]) - first
            for run in runs:
                own, k = divmod(own, FAN)
                left.append(run[own][:HEX * k])
                right.append(run[own][HEX * (k + 1):])
            left += over[0]
            right += over[1]
            rows.append(row)
            sizes.append(len(runs) + len(with_above))
    siblings = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["left", "right"])
    proofs = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), siblings)
    chosen = table.take(pa.array(rows, pa.int64()))
    return pa.table({name: chosen.column(name) for name in names} | {"proof": proofs})


def proofs(manifest: Manifest, carried: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``tree``, ``index``, ``leaf`` and ``proof`` of every row: per level the joined digests left and right of the node, up to the root.

    ``carried`` may name other columns to return than ``doc_id``."""
    over = _paths(manifest.log.where("tree = ''")).select(F.col("index").alias("rank"), "proof")
    above = manifest.roots.join(over, "rank").select("tree", F.lit(0).cast("long").alias("index"), "proof")
    carried = manifest.leaves.select("tree", "index", "doc_id") if carried is None else carried
    return _paths(manifest.log.where("tree <> ''"), stored(above, "subroot-proofs"), carried).withColumnRenamed("hash", "leaf")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one string, level by level."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def audit(manifest: Manifest, docs: DataFrame, columns: list[str]) -> DataFrame:
    """Whether the rows in the manifest are still in ``docs`` as they were.

    One row per leaf: ``doc_id``, ``tree``, ``leaf``, ``proof``, ``folded_root`` from the row's present digest, and ``verified``. Where several rows share an
    id, a leaf holds if any of them has its digest. A row that is gone has no ``folded_root`` and is not verified. New rows are not reported."""
    now = docs.select(F.col("doc_id").alias("_id"), row_digest(columns).alias("_leaf")).distinct()
    now = stored(now, "present-digests")
    same_id = F.col("doc_id").eqNullSafe(F.col("_id"))
    kept = manifest.leaves.join(now, same_id & (F.col("leaf") == F.col("_leaf")), "left").drop("_id")
    kept = stored(kept, "kept-leaves")
    changed = kept.where("_leaf is null").drop("_leaf").join(now.groupBy("_id").agg(F.min("_leaf").alias("_leaf")), same_id, "left").drop("_id")
    leaves = kept.where("_leaf is not null").unionByName(changed).select("tree", "index", "doc_id", F.col("_leaf").alias("present"))
    found = proofs(manifest, leaves).withColumn("folded_root", folded(F.col("present"), F.col("proof")))
    verified = F.coalesce(F.col("folded_root") == F.lit(manifest.root).cast("string"), F.lit(False))
    return found.select("doc_id", "tree", "leaf", "proof", "folded_root", verified.alias("verified"))
