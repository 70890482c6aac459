"""Text quality from how well good and bad examples help to compress it.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad. A text that shrinks more with the good dictionary
resembles good text. The difference of the two compressed sizes per byte,
together with how repetitive the text is by itself (the smaller size per
byte), is calibrated to a probability by logistic regression.

The model is fitted on bounded samples of labelled rows: ``DICTIONARY_ROWS``
rows of each label for the dictionaries and ``CALIBRATION_ROWS`` others for
the calibration, chosen by a hash of doc_id. A dictionary holds up to
``PIECES`` pieces of each of its texts, taken from all over the text, and at
least one of every text. Every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.sources.tables import read_table

DICTIONARY_ROWS = 4000
# One piece of each of the DICTIONARY_ROWS texts fits into DICTIONARY_BYTES.
PIECE_BYTES = 250
PIECES = 8
DICTIONARY_BYTES = 1 << 20
CALIBRATION_ROWS = 8000
LEVEL = 6
MIN_SCORE = 0.3


@lru_cache(maxsize=4)
def _compressor(examples: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(examples, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False)


def features(texts: list[str | None], bad: bytes, good: bytes) -> np.ndarray:
    """Size difference and smaller size per byte (with 30 bytes added, so
    short texts stay near the middle), logarithmic for the latter."""
    by_bad, by_good = _compressor(bad), _compressor(good)
    out = np.zeros((len(texts), 2))
    for row, text in enumerate(texts):
        data = (text or "").encode()
        with_bad, with_good = len(by_bad.compress(data)), len(by_good.compress(data))
        out[row] = (with_bad - with_good) / (len(data) + 30), np.log(min(with_bad, with_good) / (len(data) + 30))
    return out


@dataclass(frozen=True)
class QualityModel:
    """Examples of either label and the calibration; ``weights`` are those of
    the constant and the two features."""

    bad: bytes
    good: bytes
    weights: tuple[float, float, float]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is good; null counts as empty."""
        constant, *slopes = self.weights
        return 1 / (1 + np.exp(-np.clip(features(texts, self.bad, self.good) @ np.array(slopes) + constant, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Weights of a lightly regularised logistic regression, by Newton steps."""
    middle, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    design = np.c_[np.ones(len(x)), (x - middle) / scale]
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - chance) - 0.1 * weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    slopes = weights[1:] / scale
    return float(weights[0] - slopes @ middle), float(slopes[0]), float(slopes[1])


def _sampled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents; the ids are few enough
    to be sent to every task."""
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _pieces() -> Column:
    """Bytes of ``text`` in ``PIECES`` pieces at even distances from its start
    to its end. Shorter texts are cut without gaps and leave pieces empty."""
    spread = F.floor((F.octet_length("text") - PIECE_BYTES) / (PIECES - 1))
    step = F.greatest(F.lit(PIECE_BYTES), spread).cast("int")
    return F.array(*(F.substring(F.col("text").cast("binary"), step * i + 1, F.lit(PIECE_BYTES)) for i in range(PIECES)))


def _dictionary(texts: list[list[bytes]]) -> bytes:
    """One piece of every text, then another of every text that has more, and
    so on while there is room. The texts begin with different pieces."""
    filled = [[piece for piece in text if piece] for text in texts]
    chosen = [text[(row + turn) % len(text)] for turn in range(PIECES) for row, text in enumerate(filled) if turn < len(text)]
    return b"\n".join(chosen)[:DICTIONARY_BYTES] or b"\n" * 8


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to ``labels`` (doc_id, quality of 0 or 1). Two fifths of the rows
    may serve the dictionaries and the rest the calibration. Rows without an
    id or label are ignored. Without examples of both labels all texts score
    the share of good rows, or one half without any."""
    labels = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    for_dictionary = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(5)) < 2
    examples = []
    for label in (0, 1):
        texts = _sampled_texts(docs, labels.where(for_dictionary & (F.col("quality") == label)), DICTIONARY_ROWS)
        rows = texts.where("text <> ''").select(F.xxhash64("doc_id"), "doc_id", _pieces()).collect()
        examples.append(_dictionary([pieces for _, _, pieces in sorted(rows)]))
    bad, good = examples

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch.column(0).to_pylist(), bad, good)
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column(1)], names=["difference", "size", "quality"])

    sample = _sampled_texts(docs, labels.where(~for_dictionary), CALIBRATION_ROWS).select("text", F.col("quality").cast("int"))
    rows = np.array(sample.mapInArrow(extract, "difference double, size double, quality int").collect(), dtype=float).reshape(-1, 3)
    share = rows[:, 2].mean() if len(rows) else 0.5
    if share in (0, 1) or not len(rows):
        share = min(max(share, 0.01), 0.99)
        return QualityModel(bad, good, (float(np.log(share / (1 - share))), 0.0, 0.0))
    return QualityModel(bad, good, _logistic(rows[:, :2], rows[:, 2]))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every row of ``docs``; null and empty texts too."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.scores(batch.column(1).to_pylist()))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, score double")


def is_held_out() -> Column:
    """A fifth of all documents, never used for fitting."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every stored document, from a model fitted to the
    labels of documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs, read_table(spark, folder, "labels").where(~is_held_out()).select("doc_id", "quality"))
    return score(docs, model).select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
