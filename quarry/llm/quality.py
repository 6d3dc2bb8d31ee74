"""Text quality scores from an additive model with pairwise interactions.

Every text is described by a few counts and shares.  The model holds a lookup
table over the bins of each feature and of the few strongest feature pairs.
Boosting learns them: it visits the tables in turn and adds a shallow tree,
fitted to what the others leave unexplained.  A score is the sum of one entry
per table, so all texts of a batch are scored by a handful of array additions.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.sinks import Workspace
from quarry.sources import scan_table

FEATURES = ("bytes", "words", "word_length", "distinct_words", "commonest_word", "lines", "distinct_lines",
            "upper", "digits", "stops", "symbols", "beyond_ascii", "repeated_marks")
_CODES = np.arange(256)
_IS = {"upper": (_CODES >= 65) & (_CODES <= 90), "letters": ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122),
       "digits": (_CODES >= 48) & (_CODES <= 57), "stops": np.isin(_CODES, list(b".,;:?\"'()-")),
       "space": np.isin(_CODES, list(b" \t\n\v\f\r")), "beyond_ascii": _CODES >= 128}
_IS["symbols"] = ~(_IS["letters"] | _IS["digits"] | _IS["stops"] | _IS["space"] | _IS["beyond_ascii"])


def text_features(text: bytes | None) -> list[float]:
    """The values of ``FEATURES`` for a text; all zero for an empty or null one."""
    if not text:
        return [0.0] * len(FEATURES)
    codes = np.frombuffer(text, np.uint8)
    counts = np.bincount(codes, minlength=256)
    size, letters = len(text), max(1, int(counts[_IS["letters"]].sum()))
    share = {name: float(counts[mask].sum()) / size for name, mask in _IS.items()}
    words = text.split()
    seen = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    marks = _IS["symbols"][codes]
    repeated = int((marks[1:] & (codes[1:] == codes[:-1])).sum())
    n = max(1, len(words))
    return [np.log1p(size), np.log1p(len(words)), (size - float(counts[_IS["space"]].sum())) / n, len(seen) / n,
            max(seen.values(), default=0) / n, np.log1p(len(lines)), len(set(lines)) / max(1, len(lines)),
            float(counts[_IS["upper"]].sum()) / letters, share["digits"], share["stops"], share["symbols"],
            share["beyond_ascii"], repeated / size]


def _leaf_values(gradient: np.ndarray, weight: np.ndarray, axis_cuts: int, smooth: float = 1.0) -> np.ndarray:
    """Newton steps of a shallow tree over the bins: the best cut, then the best cut of either side."""
    values = np.full(len(gradient), gradient.sum() / (weight.sum() + smooth))
    if axis_cuts == 0 or len(gradient) < 2:
        return values
    g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g**2 / (h + smooth) + (gradient.sum() - g)**2 / (weight.sum() - h + smooth)
    cut = int(gain.argmax()) + 1
    return np.concatenate([_leaf_values(gradient[s], weight[s], axis_cuts - 1, smooth)
                           for s in (slice(0, cut), slice(cut, None))])


def _quadrants(gradient: np.ndarray, weight: np.ndarray, smooth: float = 1.0) -> tuple[float, np.ndarray]:
    """The cut of both features that explains most, as its gain and the four Newton steps over the grid."""
    def corners(x: np.ndarray) -> list[np.ndarray]:
        total = x.cumsum(0).cumsum(1)
        low, left, top = total[:-1, :-1], total[:-1, -1:], total[-1:, :-1]
        return [low, left - low, top - low, total[-1, -1] - left - top + low]

    if min(gradient.shape) < 2:
        return 0.0, np.zeros_like(gradient)
    g, h = corners(gradient), corners(weight)
    gain = sum(a**2 / (b + smooth) for a, b in zip(g, h, strict=True))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    steps = [a[i, j] / (b[i, j] + smooth) for a, b in zip(g, h, strict=True)]
    values = np.empty_like(gradient)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1], values[i + 1:, j + 1:] = steps
    return float(gain[i, j]), values


@dataclass
class AdditiveModel:
    """Bin edges per feature and one table of log-odds per feature and per chosen pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.edges)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for b, table in zip(bins, self.tables, strict=True):
            total += table[b]
        for (j, k), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[j], bins[k]]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 120, rate: float = 0.15,
                       max_bins: int = 32, n_pairs: int = 6) -> AdditiveModel:
    """Learn the tables from rows of features and their 0/1 labels; without rows every score is one half."""
    width = features.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    cuts = np.linspace(0, 1, max_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(features[:, j], cuts)) if len(features) else np.zeros(0) for j in range(width)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], [], [])
    if not len(features):
        return model
    bins, total = model.bins(features), np.full(len(features), model.intercept)

    def sums(cell: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return tuple(np.bincount(cell, w, size).reshape(shape) for w in (labels - p, p * (1 - p)))

    for _ in range(rounds):
        for b, table in zip(bins, model.tables, strict=True):
            step = rate * _leaf_values(*sums(b, table.shape), 2)
            table += step
            total += step[b]
    shapes = {(j, k): (len(edges[j]) + 1, len(edges[k]) + 1) for j, k in combinations(range(width), 2)}
    cells = {(j, k): bins[j] * shape[1] + bins[k] for (j, k), shape in shapes.items()}
    gains = {pair: _quadrants(*sums(cells[pair], shape))[0] for pair, shape in shapes.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pair_tables = [np.zeros(shapes[p]) for p in model.pairs]
    for _ in range(rounds // 2):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            step = rate * _quadrants(*sums(cells[pair], table.shape))[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


@F.pandas_udf(ArrayType(DoubleType()))
def features_of(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t) for t in texts])


def score_column(model: AdditiveModel, features: str) -> Column:
    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_list())) if len(rows) else [], dtype="float64")

    return score(features)


def held_out() -> Column:
    """Whether a document's label is kept for checking the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_quality_model(features: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> AdditiveModel:
    """Fit on the labelled rows of ``features`` (``doc_id``, ``features``) that are not held out.

    At most about ``max_rows`` labels take part, drawn by a hash of ``doc_id``;
    this bounds what the driver holds.  Labels that are null are left out.
    """
    usable = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").where(~held_out()).select("doc_id", "quality")
    share = min(1.0, max_rows / max(1, usable.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    rows = usable.where(drawn).join(features, "doc_id").select("doc_id", "features", "quality").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    matrix = np.stack(rows["features"].to_list()) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit_additive_model(matrix, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    Only the text is an input of the score.  Null and empty texts share one
    score; repeated rows are scored like their twins; a row without an id is
    scored but never learned from.
    """
    ws = Workspace.fresh(docs.sparkSession, "quality")
    ws.overwrite(docs.select("doc_id", features_of(F.col("text").cast("binary")).alias("features")), "features")
    features = ws.read("features")
    model = train_quality_model(features, labels, max_rows)
    return (features.select("doc_id", held_out().alias("held_out"), score_column(model, "features").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """The documents whose text scores at least one half."""
    features = docs.select("doc_id", features_of(F.col("text").cast("binary")).alias("features"))
    model = train_quality_model(features, labels, max_rows)
    scored = docs.select(F.struct("*").alias("row"), features_of(F.col("text").cast("binary")).alias("features"))
    return scored.where(score_column(model, "features") >= 0.5).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of a folder, learned from its labels."""
    return score_quality(scan_table(spark, folder, "documents"), scan_table(spark, folder, "labels"))
