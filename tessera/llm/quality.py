"""A quality classifier by compression: text is good if a dictionary of good text compresses it better than one of bad.

Two zstandard dictionaries are built from labelled text.  A text's score is the difference of its compressed sizes per
byte, turned into a probability by a logistic curve fitted on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes compressed at a time, so that a long text leans on the dictionary throughout and not only at its start.
PIECE = 2000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)


def _difference(model_good: bytes, model_bad: bytes):
    """Series of texts -> by how many bytes per byte the good dictionary compresses better; 0 for empty and null."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = _compressor(model_good), _compressor(model_bad)

        def one(text: str | None) -> float:
            raw = (text or "").encode()
            parts = [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]
            return sum(len(bad.compress(p)) - len(good.compress(p)) for p in parts) / max(len(raw), 1)

        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="float64")
    return F.pandas_udf(score, "double")


def _sample(rows: DataFrame, n: int, salt: int) -> DataFrame:
    """About ``n`` rows (never above 1.2 n + 100), chosen by a hash of their text, whatever their number."""
    share = min(1.0, n / max(rows.count(), 1))
    picked = rows.filter(F.shiftrightunsigned(F.xxhash64("text", F.lit(salt)), 11) * F.lit(2.0**-53) < share)
    return picked.limit(int(1.2 * n) + 100)


def _dictionary(rows: DataFrame, pieces: int, size: int) -> bytes:
    """A dictionary of at most ``size`` bytes from a bounded sample of pieces of the texts."""
    parts = F.transform(F.sequence(F.lit(1), F.length("text"), F.lit(PIECE)), lambda i: F.substring(F.col("text"), i, F.lit(PIECE)))
    found = sorted(r["text"].encode() for r in _sample(rows.filter("text != ''").select(F.explode(parts).alias("text")), pieces, 1).collect())
    if sum(map(len, found)) < 16 * 1024 or len(found) < 16:  # too little to choose from: keep all of it
        return b"".join(found)[:size] or b"\n" * 8
    order = np.random.default_rng(5).permutation(len(found))
    return zstandard.train_dictionary(size, [found[i] for i in order]).as_bytes()


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton steps, with a weak pull to zero that keeps separable data finite."""
    if not len(x):
        return 0.0, 0.0
    scale = max(float(np.abs(x).max()), 1e-9)
    a = np.c_[x / scale, np.ones(len(x))]
    w = np.zeros(2)
    pull = np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + pull + 1e-9 * np.eye(2), a.T @ (y - p) - pull @ w)
        w += np.clip(step, -5, 5)
    return float(w[0] / scale), float(w[1])


def fit_quality(labelled: DataFrame, pieces: int = 3000, dictionary_bytes: int = 110_000, calibration_texts: int = 10_000) -> QualityModel:
    """Fit on ``labelled`` (text, label 0/1); rows with a null text or label are left out.

    The fit reads a bounded sample: ``pieces`` parts of at most 2,000 characters for each dictionary, and the scores of
    ``calibration_texts`` other texts.  Equal texts always fall on the same side of that split.
    """
    rows = labelled.filter("text is not null and label is not null").select("text", "label")
    calibrating = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    good, bad = (_dictionary(rows.filter(~calibrating & (F.col("label") == label)), pieces, dictionary_bytes) for label in (1, 0))
    seen = _sample(rows.filter(calibrating), calibration_texts, 2).select(_difference(good, bad)("text").alias("x"), "label").toPandas()
    return QualityModel(good, bad, *_logistic(seen["x"].to_numpy(float), seen["label"].to_numpy(float)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good; null and empty texts get the score of a text that neither dictionary favours."""
    x = _difference(model.good, model.bad)(text)
    return 1 / (1 + F.exp(-(x * model.slope + model.intercept)))
