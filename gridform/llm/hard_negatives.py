"""Hard negatives for contrastive training: other classes' vectors that are close to an anchor, but not as close as its positives.

All vectors are dealt to slices at random, and each slice is an inverted multi-index: every half of a vector has a codebook of its
own, and a cell holds the rows with the same pair of codewords. A half-space score is at most the codeword's plus the anchor
half's length times the codeword's radius. A heap visits cells in the order of these bounds' sums, until
no cell left can change the answer. So the search is exact, and how close vectors lie decides only its speed.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.llm.tables import stored
from gridform.session import equip_workers

#: Rows of a slice, and anchors that meet it in one task.
SLICE, ANCHORS = 16_384, 65_536
#: Rows that a codebook is fitted on, and the rounds of that.
FIT_ROWS, FIT_ROUNDS = 4096, 6
SCALE = 256
_EXACT = 2.0 ** 53


def codebook(rows: np.ndarray, size: int) -> np.ndarray:
    """At most ``size`` centres of ``rows`` by k-means on evenly spaced rows."""
    some = rows[::max(1, len(rows) // FIT_ROWS)]
    centres = np.unique(some[::max(1, len(some) // size)][:size], axis=0)
    for _ in range(FIT_ROUNDS):
        own = nearest(some, centres)
        count = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, some)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([((centres ** 2).sum(1) - 2 * rows[k:k + 8192] @ centres.T).argmin(1) for k in range(0, len(rows), 8192)])


class MultiIndex:
    """Rows of one slice in the cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        half = vectors.shape[1] // 2
        self.cuts = slice(0, half), slice(half, None)
        size = max(1, min(32, int(np.sqrt(len(ids) / 256))))
        self.codes, self.radii, own = [], [], []
        for cut in self.cuts:
            part = vectors[:, cut]
            codes = codebook(part, size)
            code = nearest(part, codes)
            radii = np.zeros(len(codes))
            np.maximum.at(radii, code, np.sqrt(((part - codes[code]) ** 2).sum(1)))
            self.codes.append(codes)
            self.radii.append(radii)
            own.append(code)
        cells = own[0] * len(self.codes[1]) + own[1]
        order = np.lexsort((ids, cells))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cells[order], np.arange(len(self.codes[0]) * len(self.codes[1]) + 1))

    def cells(self, vector: np.ndarray):
        """Rows (first, end) of each cell with a bound on its rows' scores, the highest bound first."""
        bounds = []
        for cut, codes, radii in zip(self.cuts, self.codes, self.radii):
            most = codes @ vector[cut] + radii * np.sqrt((vector[cut] ** 2).sum())
            bounds.append(most + 1e-9 * np.abs(most) + 1e-6)  # never below the score for rounding
        first, second = (np.argsort(-b, kind="stable").tolist() for b in bounds)
        a, b = (bound[order].tolist() for bound, order in zip(bounds, (first, second)))
        waiting = [(-a[0] - b[0], 0, 0)]
        while waiting:
            bound, i, k = heapq.heappop(waiting)
            cell = first[i] * len(second) + second[k]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]
            if k + 1 < len(second):
                heapq.heappush(waiting, (-a[i] - b[k + 1], i, k + 1))
            if k == 0 and i + 1 < len(first):
                heapq.heappush(waiting, (-a[i + 1] - b[0], i + 1, 0))

    def best(self, vector: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]], count: int):
        """Per window (lowest and highest score) the first ``count`` ``wanted`` rows in it, as (ids, scores).

        A window is certified once it has ``count`` rows above the bound of all cells left, or lies above that bound itself."""
        def certified(low: float, high: float) -> bool:
            return following[0] < low or np.count_nonzero((scores > following[0]) & (scores >= low) & (scores <= high)) >= count

        scores, ids = np.zeros(0), np.zeros(0, np.int64)
        least, most = min(w[0] for w in windows), max(w[1] for w in windows)
        cells, at_once = self.cells(vector), 1
        following = next(cells, None)
        while following and not all(certified(*w) for w in windows):
            rows = []
            while following and len(rows) < at_once:
                rows.append(np.arange(*following[1:]))
                following = next(cells, None)
            at_once *= 2
            rows = np.concatenate(rows)
            rows = rows[wanted[rows]]
            new = self.vectors[rows] @ vector
            fits = (new >= least) & (new <= most)
            scores, ids = np.concatenate([scores, new[fits]]), np.concatenate([ids, self.ids[rows[fits]]])
        for a, b in windows:
            inside = np.flatnonzero((scores >= a) & (scores <= b))
            first = inside[np.lexsort((ids[inside], -scores[inside]))][:count]
            yield ids[first], scores[first].astype(np.int64)


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return np.floor(SCALE * out)


def searched(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The first ``count`` rows of the same or of other labels in each score window of each anchor.

    ``rows`` have ``vec_id``, ``label`` and ``embedding``, ``anchors`` also ``lows`` and ``highs``, the windows' limits. Returns ``anchor_id``,
    ``window`` (its number), ``rank``, ``found_id`` and ``score``; higher scores come first, then smaller ids."""
    n_rows, size = rows.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    slices, blocks = 1 + n_rows // SLICE, 1 + anchors.count() // ANCHORS

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Every row in a part of its own side, once for each part of the other side."""
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("slice", "block")

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({c: np.zeros(0, np.int64) for c in ("anchor_id", "window", "found_id", "score")})]
        if len(rows) and len(anchors):
            vectors, asking = _matrix(rows["embedding"], size), _matrix(anchors["embedding"], size)
            if np.abs(vectors).max(initial=0) * np.abs(asking).max(initial=0) * size >= _EXACT:
                raise ValueError("components are too large for exact scores")
            index = MultiIndex(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors)
            for anchor, label, vector, *limits in zip(anchors["vec_id"], anchors["label"], asking, anchors["lows"], anchors["highs"]):
                wanted = ((index.labels == label) == same_label) & (index.ids != anchor)
                for window, (ids, scores) in enumerate(index.best(vector, wanted, list(zip(*limits)), count)):
                    out.append(pd.DataFrame({"anchor_id": anchor, "window": window, "found_id": ids, "score": scores}))
        return pd.concat(out)

    found = dealt(rows, "slice", slices, "block", blocks).cogroup(dealt(anchors, "block", blocks, "slice", slices)).applyInPandas(
        search, "anchor_id long, window int, found_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count), "nearest")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same label, the ``negatives`` nearest rows of other labels whose
    score is ``least_percent`` to ``most_percent`` of the positive's.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; a score is the inner product after scaling components by 256 and rounding down. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Rows with a null id, label, vector or component, or a
    component that is not finite, take no part. Shorter vectors count as padded with zeros. Ties go to smaller ids. Repeated rows
    are partners each; an anchor is never its own, and of anchors with the same id the least one counts. Components whose
    products exceed 53 bits are an error."""
    equip_workers(vectors.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    kinds = {"vec_id": "long", "label": "long", "embedding": "array<double>"}
    anchors = rows.where(is_anchor).select(*[F.col(c).cast(k).alias(c) for c, k in kinds.items()])
    rows = rows.select(*[F.col(c).cast(k).alias(c) for c, k in kinds.items()])
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("one")).select("vec_id", "one.*")
    anchors = stored(anchors, "anchors")

    everything = [F.array(F.lit(sign * 2 ** 62)).alias(name) for sign, name in ((-1, "lows"), (1, "highs"))]
    near = searched(rows, anchors.select("*", *everything), True, positives)
    near = near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    asked = stored(anchors.join(scores, "vec_id").select(
        "*", F.transform("scores", lambda s: F.ceil(s * least_percent / 100)).alias("lows"),
        F.transform("scores", lambda s: F.floor(s * most_percent / 100)).alias("highs")), "windows")
    far = searched(rows, asked.drop("scores"), False, negatives)
    window = asked.select(F.col("vec_id").alias("anchor_id"), F.posexplode("scores").alias("window", "positive_score"))
    return near.join(window, ["anchor_id", "positive_score"]).join(far, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
