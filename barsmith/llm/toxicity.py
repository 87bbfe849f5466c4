"""Score texts for toxicity by how well two compression dictionaries fit their windows.

One zstandard dictionary is trained on ordinary text, the other also on what sets toxic text
apart. A window (a word with its borders) that the second one compresses better speaks for
toxicity. Letters are spelled with four bytes each, as zstandard measures nothing shorter.
The best windows of a text give its score, calibrated on labelled texts that the
dictionaries did not see.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import documents, held_out
from barsmith.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
TRAINING_TEXTS = {1: 1000, 0: 3000}
"""Most toxic and ordinary texts to learn from; they are chosen by a hash of their id."""
ORDINARY_WORDS = 8000
BEST_WINDOWS = 3
MARKS_PER_TEXT = 4
SIGNIFICANT = 15.0
MOST_BYTES = 8
THRESHOLD = 0.7
CACHED_WORDS = 500_000
LONGEST_WINDOW = 60


def _spell(text: str) -> bytes:
    return b"".join((crc32(c.encode("utf-8", "replace")) * 2654435761 % 2**32).to_bytes(4, "little") for c in text)


def _excess(toxic: int, of_toxic: int, ordinary: int, of_ordinary: int) -> float:
    """Log-likelihood ratio for a word being more frequent in toxic texts; 0 if it isn't clearly so."""
    if toxic * of_ordinary <= 4 * ordinary * of_toxic:
        return 0.0
    rate = (toxic + ordinary) / (of_toxic + of_ordinary)
    part = lambda k, n, p: k * math.log(k / n / p) if k else 0.0
    return 2 * (part(toxic, of_toxic, rate) + part(ordinary, of_ordinary, rate)
                + part(of_toxic - toxic, of_toxic, 1 - rate) + part(of_ordinary - ordinary, of_ordinary, 1 - rate))


def distinctive_words(toxic: Sequence[set[str]], ordinary: Counter, of_ordinary: int) -> list[str]:
    """Few words that between them occur in most toxic texts and hardly elsewhere, the best first.

    Each is chosen for the texts that hold fewer than ``MARKS_PER_TEXT`` of the words before it.
    """
    counts = Counter(w for words in toxic for w in words)
    known = {w for w, n in counts.items() if _excess(n, len(toxic), ordinary[w], of_ordinary) > SIGNIFICANT}
    left, chosen = [[words & known, MARKS_PER_TEXT] for words in toxic], []
    while best := Counter(w for words, _ in left for w in words):
        word = max(best, key=lambda w: (best[w] / (1 + 20 * ordinary[w]), w))
        if best[word] < 3:
            break
        chosen.append(word)
        left = [[words - {word}, need - (word in words)] for words, need in left if need > (word in words)]
    return chosen


class ToxicityModel:
    """Two dictionaries and the weights that turn a text's best windows into a probability."""

    def __init__(self, ordinary: bytes, toxic: bytes, weights: Sequence[float]):
        self.ordinary, self.toxic, self.weights = ordinary, toxic, np.asarray(weights, float)
        self._compressors, self._gains = None, {}

    def __reduce__(self):
        return ToxicityModel, (self.ordinary, self.toxic, self.weights)

    @staticmethod
    def _compressor(content: bytes) -> zstd.ZstdCompressor:
        dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        settings = zstd.ZstdCompressionParameters.from_level(
            19, source_size=4 * LONGEST_WINDOW, dict_size=len(content), format=zstd.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=0, write_checksum=0, write_dict_id=0)
        dictionary.precompute_compress(compression_params=settings)
        return zstd.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def _gain(self, word: str) -> int:
        if (gain := self._gains.get(word)) is None:
            if len(self._gains) > CACHED_WORDS:
                self._gains.clear()
            plain, rude = self._compressors
            spelled = [_spell(f" {word[i:i + LONGEST_WINDOW]} ") for i in range(0, len(word), LONGEST_WINDOW)]
            gain = self._gains[word] = max(len(plain.compress(s)) - len(rude.compress(s)) for s in spelled)
        return gain

    def best_windows(self, text: str | None) -> list[int]:
        """Bytes saved in the best windows of ``text``, most first."""
        if self._compressors is None:
            self._compressors = self._compressor(self.ordinary), self._compressor(self.toxic)
        gains = sorted(map(self._gain, set(WORD.findall((text or "").lower()))), reverse=True)[:BEST_WINDOWS]
        return [min(max(g, 0), MOST_BYTES) for g in gains + [0] * (BEST_WINDOWS - len(gains))]

    def probability(self, windows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(windows @ self.weights[1:] + self.weights[0], -30, 30)))


def _dictionaries(texts: Sequence[str], toxic: np.ndarray) -> tuple[bytes, bytes]:
    words = [set(WORD.findall(t.lower())) for t in texts]
    ordinary = Counter(w for found, bad in zip(words, toxic) if not bad for w in found)
    marks = distinctive_words([found for found, bad in zip(words, toxic) if bad], ordinary, int((~toxic).sum()) or 1)
    common = [w for w, _ in sorted(ordinary.items(), key=lambda x: (-x[1], x[0]))[:ORDINARY_WORDS]][::-1]
    return _spell(f" {' '.join(common)} "), _spell(f" {' '.join(common + marks[::-1])} ")


def _calibrate(windows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty."""
    x = np.column_stack([np.ones(len(windows)), windows])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights)), slope)
    return weights


def fit(texts: Sequence[str], toxic: Sequence[bool]) -> ToxicityModel:
    """Train on labelled texts. Each half is scored with dictionaries from the other to calibrate."""
    toxic = np.asarray(toxic, bool)
    half = np.array([crc32(t.encode("utf-8", "replace")) % 2 for t in texts], bool)
    windows = np.zeros((len(texts), BEST_WINDOWS))
    for part in (half, ~half):
        learned = ToxicityModel(*_dictionaries([t for t, p in zip(texts, part) if not p], toxic[~part]), [0] * (BEST_WINDOWS + 1))
        windows[part] = np.array([learned.best_windows(t) for t, p in zip(texts, part) if p]).reshape(-1, BEST_WINDOWS)
    return ToxicityModel(*_dictionaries(texts, toxic), _calibrate(windows, toxic))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: dict[int, int] | None = None) -> DataFrame:
    """``text, toxic`` of a bounded number of labelled documents of each class, chosen by a hash of their id.

    The choice is made among the ``labels`` (``doc_id, toxic``), so no other text leaves its place.
    """
    chosen = [labels.where(F.col("toxic") == label).select("doc_id", F.lit(label).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for label, n in (most or TRAINING_TEXTS).items()]
    return docs.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.union, chosen)), "doc_id").select("text", "toxic")


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit a model to a sample of ``text, toxic`` rows (1 or 0) that the driver can hold; rows with a null are left out."""
    usable = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = usable.toPandas().sort_values(["toxic", "text"])
    return fit(rows["text"].tolist(), (rows["toxic"] == 1).tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) added or replaced.

    Every word of a text is a window. Null texts and texts without letters get the score of
    a text in which nothing speaks for toxicity.
    """
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            windows = np.array([model.best_windows(t) for t in batch], float).reshape(-1, BEST_WINDOWS)
            yield pd.Series(model.probability(windows))

    return docs.withColumn("score", scored("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir, "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(~held_out(F.col("doc_id")))
    model = train_toxicity(labelled_sample(docs, labels))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
