"""Quality scores of texts: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel over a few dozen statistics of the whole text. Each task adds up its own
part of the normal equations, so what reaches the driver depends on the number of features alone. An isotonic curve,
fitted on labelled rows kept out of the regression, turns its output into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from priceflow.llm.rows import texts, written

SIGNS = "!?.,;:|/\\#$%&*{}<>=@_\"'()+-"
_ENDS = re.compile(r"[.!?][\"')]*\s")
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def statistics(text: str) -> list[float]:
    """Statistics of one text; an empty text has zeros."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    words, lines = text.lower().split(), [line for line in text.split("\n") if line.strip()]
    if not words:
        return [0.0] * STATISTICS
    share = np.bincount(data, minlength=256) / len(data)
    used = share[share > 0]
    sizes = np.fromiter(map(len, words), dtype=np.float64, count=len(words))
    counts, line_counts = Counter(words), Counter(lines)
    common = np.sort(np.fromiter(counts.values(), dtype=np.float64, count=len(counts)))[-3:]
    repeated = sum(times * len(line) for line, times in line_counts.items() if times > 1)
    return [
        np.log1p(len(data)),
        np.log1p(len(words)),
        np.log1p(len(lines)),
        np.log1p(len(words) / max(1, len(lines))),
        np.log1p(len(words) / (1 + len(_ENDS.findall(text)))),
        sizes.mean(),
        sizes.std(),
        np.log1p(sizes.max()),
        (sizes <= 3).mean(),
        len(counts) / len(words) ** 0.8,
        common[-1] / len(words),
        common.sum() / len(words),
        1 - len(line_counts) / max(1, len(lines)),
        repeated / len(text),
        len(zlib.compress(data, 1)) / (len(data) + 20),
        -(used * np.log2(used)).sum(),
        share[65:91].sum(),
        share[48:58].sum(),
        share[_LETTER].sum(),
        share[128:].sum(),
        *np.sqrt(share[[ord(sign) for sign in SIGNS]]),
    ]


STATISTICS = 20 + len(SIGNS)


def with_statistics(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc_id, text_hash, stats`` of every text, written once."""
    rows = texts(docs, id_column, text_column).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = pa.array([statistics(text.as_py()) for text in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], stats], names=["doc_id", "text_hash", "stats"])

    schema = T.StructType([*rows.schema.fields[:2], T.StructField("stats", T.ArrayType(T.DoubleType()))])
    return written(rows.mapInArrow(measure, schema), "statistics")


@dataclass
class QualityModel:
    """Scales of the statistics, the random projection, ridge weights and the knots of the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    raw_knots: np.ndarray
    probabilities: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.centre) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.projection + self.phase) * np.sqrt(2 / len(self.phase))
        return np.hstack([waves, scaled, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probabilities; a small share of the raw output keeps the order of texts on one step of the curve."""
        raw = self.raw(stats)
        return np.clip(0.99 * np.interp(raw, self.raw_knots, self.probabilities) + 0.01 * np.clip(raw, 0, 1), 0, 1)


def isotonic(values: np.ndarray, positives: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best non-decreasing curve through sorted points: neighbours that would fall are pooled."""
    blocks: list[list[float]] = []
    for value, positive, count in zip(values, positives, rows, strict=True):
        blocks.append([value * count, positive, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    total, positive, count = np.array(blocks).T
    return total / count, positive / count


def fit_quality(
    stats: DataFrame, labels: DataFrame, waves: int = 256, ridge: float = 1e-3, most_rows: int = 300_000, seed: int = 7
) -> QualityModel:
    """Fit on the labelled rows (``labels``: ``doc_id, label`` of 0 or 1), at most about ``most_rows`` of them.

    A bounded sample, drawn by a hash of the id, is enough for a fixed number of features. Rows without a label are left out;
    without any usable label every text scores 0.5.
    """
    known = labels.where("label in (0, 1)")
    share = min(1.0, most_rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000)
    rows = written(stats.join(known.where(drawn), "doc_id").select("doc_id", "stats", F.col("label").cast("double").alias("label")), "labelled")

    summary = rows.agg(*(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS))).first()
    centre, scale = np.array([value or 0.0 for value in summary]).reshape(2, STATISTICS)
    rng = np.random.default_rng(seed)
    size = waves + STATISTICS + 1
    model = QualityModel(
        centre,
        np.where(scale > 1e-9, scale, 1.0),
        rng.standard_normal((STATISTICS, waves)) / np.sqrt(STATISTICS),
        rng.uniform(0, 2 * np.pi, waves),
        np.zeros(size),
        np.array([0.0]),
        np.array([0.5]),
    )
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(4)) == 0
    upper = np.triu_indices(size + 1)

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            both = np.hstack([model.features(np.stack(batch["stats"])), batch[["label"]].to_numpy()])
            total += both.T @ both
        yield pd.DataFrame({"place": np.arange(len(upper[0])), "part": total[upper]})

    sums = rows.where(~calibrates).mapInPandas(normal_equations, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
    total = np.zeros((size + 1, size + 1))
    total[tuple(axis[sums["place"]] for axis in upper)] = sums["part"]
    total = np.triu(total) + np.triu(total, 1).T
    if not total[-2, -2]:
        return model
    model.weights = np.linalg.solve(total[:-1, :-1] + ridge * total[-2, -2] * np.eye(size) / size, total[:-1, -1])

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"step": np.round(np.clip(model.raw(np.stack(batch["stats"])), -2, 3) * 1000).astype(int), "label": batch["label"]})

    steps = rows.where(calibrates).mapInPandas(scored, "step int, label double").groupBy("step").agg(F.sum("label").alias("ones"), F.count("*").alias("rows"))
    curve = steps.orderBy("step").toPandas()
    if len(curve):
        model.raw_knots, model.probabilities = isotonic(curve["step"] / 1000, curve["ones"], curve["rows"])
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` with ``score``, the probability of label 1, in place of the statistics."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("stats").flatten().to_numpy().reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(model.score(values))], names=["doc_id", "text_hash", "score"])

    return stats.mapInArrow(score, T.StructType([*stats.schema.fields[:2], T.StructField("score", T.DoubleType())]))


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, text_hash, score`` of every row, learned from ``labels`` (``doc_id, label``).

    Scores depend on the text alone. A null text counts as empty; an empty text has a score too. Repeated rows stay repeated.
    """
    stats = with_statistics(docs, id_column, text_column)
    return score_quality(stats, fit_quality(stats, labels))
