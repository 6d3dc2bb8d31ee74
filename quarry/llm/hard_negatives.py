"""Hard negatives for contrastive training, from exact scores against every row.

Vectors are scaled to whole numbers and stored as bit planes: one byte holds one
bit of eight neighbouring dimensions.  For every anchor and group of eight
dimensions a table lists the sums of all 256 subsets of the anchor's values
there.  A candidate's byte picks its subset, so one lookup stands for eight
multiplications, and the lookups of all planes, shifted and added, are the exact
inner product.

Anchors are a stated set of rows.  They are sent to the tasks in blocks, and each
block passes over all candidates twice: for the best rows of the anchor's own
label, then for the best rows of other labels that score just below those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.sinks import Workspace
from quarry.sources import scan_table

GROUP = 8
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_numbers(vectors: list, dimensions: int, scale: float) -> np.ndarray:
    """Every component times ``scale``, rounded down; short vectors end in zeros."""
    values = np.zeros((len(vectors), -(-dimensions // GROUP) * GROUP))
    for row, vector in enumerate(vectors):
        values[row, :len(vector)] = vector
    # the largest double below 2**63
    return np.clip(np.floor(values * scale), float(LEAST), math.nextafter(2.0 ** 63, 0)).astype(np.int64)


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bytes by row, plane and group; the last plane holds the signs."""
    bits = values[:, None, :] >> np.arange(planes)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """By group, byte and anchor: the sum of the anchor's values where the byte has a bit set."""
    groups = anchors.T.reshape(-1, GROUP, len(anchors))
    sums = np.zeros((len(groups), 1, len(anchors)), np.int64)
    for i in range(GROUP):
        sums = np.concatenate((sums, sums + groups[:, i:i + 1]), axis=1)
    # the narrowest type that holds the sum of one lookup in every group
    most = np.abs(sums.astype(float)).max(axis=1).sum(axis=0).max(initial=0)
    return sums.astype(np.int16 if most < 1 << 15 else np.int32 if most < 1 << 31 else np.int64)


def exact_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows) and anchors (columns)."""
    narrow = sums.dtype == np.int16 and planes.shape[1] <= 16
    total = np.zeros((len(planes), sums.shape[2]), np.int32 if narrow else np.int64)
    found = np.empty(total.shape, sums.dtype)
    for plane in range(planes.shape[1]):
        part = np.zeros_like(found)
        for group, table in enumerate(sums):
            part += np.take(table, planes[:, plane, group], axis=0, out=found, mode="clip")
        shifted = part.astype(total.dtype) << plane
        total += -shifted if plane == planes.shape[1] - 1 else shifted
    return total


class Best:
    """Per anchor and range of scores, the first ``k`` rows found so far: highest score, then smallest id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.floor, self.ceiling = low.min(axis=1), high.max(axis=1)
        self.waiting: list[tuple[np.ndarray, ...]] = []
        self.size, self.limit = 0, 1 << 18

    def add(self, anchor: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        self.waiting.append((anchor, score.astype(np.int64), row_id))
        self.size += len(anchor)
        if self.size > self.limit:
            rows, places, _ = self._sorted()
            kept = np.unique(places)  # a row of several ranges waits once
            self.waiting = [tuple(x[kept] for x in rows)]
            self.size = len(kept)
            self.limit = max(self.limit, 2 * self.size)

    def first(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, score and id of each range's best rows, and the range's number."""
        rows, places, ranges = self._sorted()
        return *(x[places] for x in rows), ranges

    def _sorted(self) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
        """All waiting rows in order, the places of each range's best, and the range's number."""
        anchor, score, row_id = (np.concatenate(x) for x in zip(*self.waiting, strict=True)) if self.waiting else (
            np.zeros(0, np.int64),) * 3
        order = np.lexsort((row_id, ~score, anchor))
        anchor, score, row_id = anchor[order], score[order], row_id[order]
        start = np.searchsorted(anchor, np.arange(len(self.low)))
        places, ranges, worst = [], [], []
        for number in range(self.low.shape[1]):
            low, high = self.low[:, number], self.high[:, number]
            first = start + np.bincount(anchor[score > high[anchor]], minlength=len(low))
            past = start + np.bincount(anchor[score >= low[anchor]], minlength=len(low))
            count = np.clip(past - first, 0, self.k)
            places.append(np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
            ranges.append(np.full(count.sum(), number))
            # a full range takes no row below its last one; an empty one takes none at all
            full = count == self.k
            least = low.copy()
            least[full] = score[first[full] + self.k - 1]
            worst.append(np.where(low > high, MOST, least))
        self.floor = np.min(worst, axis=0)
        return (anchor, score, row_id), np.concatenate(places), np.concatenate(ranges)


def _label_runs(labels: np.ndarray) -> dict:
    order = np.argsort(labels, kind="stable")
    values, first = np.unique(labels[order], return_index=True)
    return dict(zip(values.tolist(), np.split(order, first[1:]), strict=True))


def _best_rows(packed: DataFrame, shape: tuple[int, int], values: np.ndarray, labels: np.ndarray, ids: np.ndarray,
               low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """``anchor`` (its number), ``part`` (the range), ``score`` and ``row_id`` of each task's best rows."""
    sent = packed.sparkSession.sparkContext.broadcast((values, labels, ids, low, high))

    def scan(batches: Iterator[pa.RecordBatch], chunk: int = 2048, width: int = 256) -> Iterator[pa.RecordBatch]:
        values, labels, ids, low, high = sent.value
        best = Best(low, high, k)
        runs = _label_runs(labels) if same_label else {None: np.arange(len(labels))}
        parts = [(label, run[i:i + width], subset_sums(values[run[i:i + width]]))
                 for label, run in runs.items() for i in range(0, len(run), width)]
        for whole in batches:
            for first in range(0, whole.num_rows, chunk):
                batch = whole.slice(first, chunk)
                row_ids, row_labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                planes = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, *shape)
                alike = _label_runs(row_labels) if same_label else {None: np.arange(len(row_labels))}
                for label, columns, sums in parts:
                    if label not in alike:
                        continue
                    rows = alike[label]
                    scores = exact_scores(planes[rows], sums)
                    row, column = np.nonzero((scores >= best.floor[columns]) & (scores <= best.ceiling[columns]))
                    score, anchor, row = scores[row, column], columns[column], rows[row]
                    fits = row_ids[row] != ids[anchor] if same_label else row_labels[row] != labels[anchor]
                    best.add(anchor[fits], score[fits], row_ids[row[fits]])
        anchor, score, row_id, part = best.first()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (anchor, part, score, row_id)],
                                         ["anchor", "part", "score", "row_id"])

    found = packed.mapInArrow(scan, "anchor long, part long, score long, row_id long")
    order = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        low: int = 80, high: int = 100, scale: float = 256, anchor_block: int = 4096) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score just below the positive.

    ``rows`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``;
    ``is_anchor`` picks the anchors.  Components are multiplied by ``scale`` and
    rounded down, and a score is the inner product of two such rows.  An anchor's
    positives are its ``positives`` best other rows of the same label, and its
    negatives for one of them are the ``negatives`` best rows of other labels
    whose score lies between ``low`` and ``high`` percent of the positive's.  Ties
    go to the smaller ``vec_id``.  Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part.  Shorter vectors count as if they ended in zeros.  A
    score beyond 64 bits wraps around, as products of whole numbers do in Spark.
    Repeated rows are candidates as often as they stand, but a row is never its
    own positive, and a repeated anchor is asked for once.  An anchor without
    positives, or without rows in that range, gives no row.  Other columns are
    ignored.  ``anchor_block`` is the mean number of anchors sent to the tasks
    together.
    """
    spark, ws = rows.sparkSession, Workspace.fresh(rows.sparkSession, "hard-negatives")
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                        F.col("embedding").cast("array<double>").alias("embedding"),
                        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    size, least, most, anchors = valid.agg(
        F.max(F.size("embedding")), F.min(F.array_min("embedding")), F.max(F.array_max("embedding")), F.count_if("is_anchor")).first()
    dimensions = max(1, size or 0)
    ends = whole_numbers([[least or 0.0], [most or 0.0]], 1, scale)[:, 0].tolist()
    planes = 1 + max((x if x >= 0 else ~x).bit_length() for x in ends)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = bit_planes(whole_numbers(batch.column(2).to_pylist(), dimensions, scale), planes)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([p.tobytes() for p in packed], pa.binary())],
                                             ["vec_id", "label", "planes"])

    ws.overwrite(valid.drop("is_anchor").mapInArrow(pack, "vec_id long, label long, planes binary"), "packed")
    packed, shape = ws.read("packed"), (planes, -(-dimensions // GROUP))
    blocks = max(1, math.ceil(anchors / anchor_block))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    ws.overwrite(valid.where("is_anchor").select("vec_id", "label", "embedding", block).distinct(), "anchors", ["block"])
    ws.overwrite(spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                           "negative_score long"), "found")
    for number in range(blocks):
        asked = ws.read("anchors").where(F.col("block") == number).select("vec_id", "label", "embedding").toArrow()
        if not asked.num_rows:
            continue
        ids, labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
        values = whole_numbers(asked["embedding"].to_pylist(), dimensions, scale)
        anywhere = np.full((len(ids), 1), LEAST), np.full((len(ids), 1), MOST)
        best = _best_rows(packed, shape, values, labels, ids, *anywhere, positives, same_label=True).toArrow()
        anchor, part, score = (best[c].to_numpy() for c in ("anchor", "rank", "score"))
        # without a positive the range is empty
        least, most = np.full((len(ids), positives), MOST), np.full((len(ids), positives), LEAST)
        least[anchor, part - 1] = [-(-low * s // 100) for s in score.tolist()]
        most[anchor, part - 1] = [high * s // 100 for s in score.tolist()]
        pairs = spark.createDataFrame(pa.table({
            "anchor": anchor, "part": part.astype(np.int64) - 1, "anchor_id": ids[anchor], "positive_id": best["row_id"],
            "positive_score": best["score"]}))
        near = _best_rows(packed, shape, values, labels, ids, least, most, negatives, same_label=False)
        ws.append(near.join(F.broadcast(pairs), ["anchor", "part"]).select(
            "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "found")
    return ws.read("found")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding of a folder.

    One label in seven is moved on by one first, so that the labels are as noisy as those of real collections.
    """
    rows = scan_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
