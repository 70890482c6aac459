"""Finding benchmark items in training documents, reworded ones included.

1. Documents are read as overlapping passages of ``2 * STEP`` words. Their
   TF-IDF vectors are taken over the telling words of the benchmark (those
   that few items share), hashed to ``FEATURES`` places. One pass over all documents counts passages per
   feature and multiplies the passage matrix with a random one, from which
   the basis of a randomised singular value decomposition follows.
2. Items and passages are compared by cosine in that latent space. Runs of
   ``SEED_WORDS`` words that a text shares with an item point to it too, so
   that no item copied word for word is missed, whatever its cosine.
3. Candidates are read word by word: the longest common subsequence must
   hold most of the item, or half of it together with the item's last
   words, where its answer stands.

Items of fewer than ``SHORT_WORDS`` words occur in ordinary prose by chance.
They count only in texts that hold the same words and nothing else.

The benchmark is handled ``ITEM_BLOCK`` items at a time, which bounds what
every task is sent, whatever the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.words import Words, sequence_hashes, slices, words_of
from tripyard.sources.tables import read_table

STEP = 16
FEATURES = 2048
RANK = 64
MIN_COSINE = 0.45
COPIED_SHARE = 0.7
REWORDED_SHARE = 0.5
ANSWER_WORDS = 5
SEED_WORDS = 4
SHORT_WORDS = 8
COMMON_SHARE = 0.01
MIN_TELLING = 4
ITEM_BLOCK = 5000
# Small enough for the word vectors of a slice to stay in cache.
SLICE_BYTES = 1 << 18
PARTS = 8


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(17)).astype(np.int64) % FEATURES


def telling_words(items: list[np.ndarray]) -> np.ndarray:
    """Word hashes that at most ``COMMON_SHARE`` of the items (or three) use.
    An item that would keep fewer than ``MIN_TELLING`` words keeps them all."""
    own = [np.unique(item) for item in items]
    words, times = np.unique(np.concatenate(own), return_counts=True)
    telling = words[times <= max(3, COMMON_SHARE * len(items))]
    plain = [item for item in own if np.isin(item, telling).sum() < MIN_TELLING]
    return np.unique(np.concatenate([telling, *plain]))


class KnownHashes:
    """Hashes of words or word runs to look for in texts; ``known`` is sorted.
    A table over their last ``bits`` bits rules out most others at once."""

    def __init__(self, known: np.ndarray, bits: int = 16):
        self.known = known
        self.mask = np.uint64((1 << bits) - 1)
        self.maybe = np.zeros(1 << bits, dtype=bool)
        self.maybe[(self.known & self.mask).astype(np.int64)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``hashes`` that hold a known one."""
        at = np.flatnonzero(self.maybe[(hashes & self.mask).astype(np.int64)])
        found = np.searchsorted(self.known, hashes[at])
        return at[self.known[np.minimum(found, len(self.known) - 1)] == hashes[at]]


class Seeds:
    """Runs of ``SEED_WORDS`` words that at most three items share, and the
    rarest runs of every item, so that each item has one."""

    def __init__(self, items: list[np.ndarray]):
        sizes = np.array([len(item) - SEED_WORDS + 1 for item in items])
        first = np.cumsum(sizes) - sizes
        hashes = np.concatenate([sequence_hashes(item, SEED_WORDS)[:size] for item, size in zip(items, sizes, strict=True)])
        _, same, times = np.unique(hashes, return_inverse=True, return_counts=True)
        times = times[same]
        kept = np.flatnonzero(times <= np.maximum(3, np.repeat(np.minimum.reduceat(times, first), sizes)))
        kept = kept[np.argsort(hashes[kept], kind="stable")]
        self.hashes, self.items = hashes[kept], np.repeat(np.arange(len(items)), sizes)[kept]
        self.places = kept - first[self.items]
        self.known = KnownHashes(np.unique(self.hashes), bits=20)

    def find(self, words: Words) -> set[tuple[int, int, int]]:
        """Text number, item and the step of ``STEP`` words where the item
        would begin, for every run shared."""
        runs = sequence_hashes(words.hashes, SEED_WORDS)
        at = self.known.places(runs)
        row = np.searchsorted(words.first, at, side="right") - 1
        inside = at + SEED_WORDS <= words.first[row + 1]
        at, row = at[inside], row[inside]
        low, high = np.searchsorted(self.hashes, runs[at], side="left"), np.searchsorted(self.hashes, runs[at], side="right")
        times = high - low
        seeds = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        begins = (np.repeat(at, times) - self.places[seeds]) // STEP
        return set(zip(np.repeat(row, times).tolist(), self.items[seeds].tolist(), begins.tolist(), strict=True))


@dataclass
class Steps:
    """Telling words of some texts, by step of ``STEP`` words: ``first[i]``
    is where step ``number[i]`` of text ``row[i]`` begins in ``features``."""

    features: np.ndarray
    first: np.ndarray
    row: np.ndarray
    number: np.ndarray

    def passages(self, vectors: np.ndarray) -> np.ndarray:
        """Sum of the word vectors of each step and the step after it."""
        sums = np.add.reduceat(vectors[self.features], self.first, axis=0)
        follows = np.flatnonzero((self.row[1:] == self.row[:-1]) & (self.number[1:] == self.number[:-1] + 1))
        total = sums.copy()
        total[follows] += sums[follows + 1]
        return total


def _steps(words: Words, used: KnownHashes) -> Steps:
    at = used.places(words.hashes)
    row = np.searchsorted(words.first, at, side="right") - 1
    number = (at - words.first[row]) // STEP
    new = np.ones(len(at), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (number[1:] != number[:-1])
    first = np.flatnonzero(new)
    return Steps(_features(words.hashes[at]), first, row[first], number[first])


def _latent_basis(docs: DataFrame, used: KnownHashes) -> np.ndarray:
    """Latent vector of every feature. With T the passages' term counts and D
    the inverse document frequencies, the pass over the documents gives T'T R
    for a random R. From D T'T R follow the leading right singular vectors and
    singular values of T D (the Nystrom form of the decomposition). Dividing
    by the singular values keeps common words from ruling the comparison."""
    start = np.random.default_rng(7).standard_normal((FEATURES, RANK)).astype(np.float32)
    width = RANK + 1

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, passages = np.zeros((FEATURES, width)), 0
        for batch in batches:
            for begin, end in slices(batch.column(0), SLICE_BYTES):
                steps = _steps(words_of(batch.column(0).slice(begin, end - begin), lower=True), used)
                if not len(steps.first):
                    continue
                sizes = np.diff(np.append(steps.first, len(steps.features)))
                projected = np.repeat(steps.passages(start), sizes, axis=0)
                order = np.argsort(steps.features, kind="stable")
                features, groups = np.unique(steps.features[order], return_index=True)
                total[features, :RANK] += np.add.reduceat(projected[order], groups, axis=0)
                total[features, RANK] += np.diff(np.append(groups, len(order)))
                passages += len(steps.first)
        if passages:
            parts = total.reshape(PARTS, -1)
            yield pa.record_batch([pa.array(range(PARTS), pa.int32()), pa.array([passages] * PARTS, pa.int64()), pa.array(list(parts), pa.list_(pa.float64()))], names=["part", "passages", "sums"])

    parts = docs.select("text").mapInArrow(sketch, "part int, passages long, sums array<double>")
    summed = parts.groupBy("part").agg(F.sum("passages").alias("passages"), vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect()
    if not summed:
        return np.zeros((FEATURES, RANK), dtype=np.float32)
    total = np.concatenate([row.sums for row in sorted(summed)]).reshape(FEATURES, width)
    weight = np.log((1 + summed[0].passages) / (1 + total[:, RANK])).clip(0.01)
    image, start = total[:, :RANK] * weight[:, None], start / weight[:, None]
    values, vectors = np.linalg.eigh((start.T @ image + image.T @ start) / 2)
    used_values = values > values[-1] * 1e-9
    basis, singular, _ = np.linalg.svd(image @ vectors[:, used_values] / np.sqrt(values[used_values]), full_matrices=False)
    return (basis / singular * weight[:, None]).astype(np.float32)


def common_subsequence(item: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of an item and some words;
    ``item`` maps each of its words to the bits of the word's positions."""
    rest = (1 << length) - 1
    for word in words:
        if word in item:
            both = rest & item[word]
            rest = (rest + both) | (rest - both)
    return length - (rest & ((1 << length) - 1)).bit_count()


class BenchmarkIndex:
    """Items of a benchmark, ready to be found in texts."""

    def __init__(self, docs: DataFrame, item_ids: list[int], texts: list[str]):
        words = words_of(pa.array(texts, pa.string()), lower=True)
        found = [(item_id, words.hashes[a:b]) for item_id, a, b in zip(item_ids, words.first[:-1], words.first[1:], strict=True)]
        self.short: dict[bytes, list[int]] = {}
        for item_id, item in found:
            if len(item) < SHORT_WORDS:
                self.short.setdefault(item.tobytes(), []).append(item_id)
        self.ids = [item_id for item_id, item in found if len(item) >= SHORT_WORDS]
        items = [item for _, item in found if len(item) >= SHORT_WORDS]
        self.words = [item.tolist() for item in items]
        self.bits: list[dict[int, int]] = []
        for item in self.words:
            bits: dict[int, int] = {}
            for place, word in enumerate(item):
                bits[word] = bits.get(word, 0) | 1 << place
            self.bits.append(bits)
        if not items:
            return
        self.seeds = Seeds(items)
        self.used = KnownHashes(telling_words(items))
        self.vectors = _latent_basis(docs, self.used)
        latent = np.array([self.vectors[_features(item[self.used.places(item)])].sum(axis=0) for item in items])
        self.latent = latent / (np.linalg.norm(latent, axis=1, keepdims=True) + 1e-9)

    def _share(self, item: int, words: list[int]) -> float:
        """Share of the item that the words hold in order; 0 if too little."""
        length = len(self.words[item])
        share = common_subsequence(self.bits[item], length, words) / length
        if share >= COPIED_SHARE:
            return share
        answer = self.words[item][-ANSWER_WORDS:]
        answered = share >= REWORDED_SHARE and any(words[i : i + len(answer)] == answer for i in range(len(words) - len(answer) + 1))
        return share if answered else 0.0

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Text number, item and a word near the item's middle."""
        for row, item, begin in self.seeds.find(words):
            yield row, item, begin * STEP + (STEP + len(self.words[item])) // 2
        steps = _steps(words, self.used)
        if len(steps.first):
            passages = steps.passages(self.vectors)
            close = passages @ self.latent.T >= MIN_COSINE * np.linalg.norm(passages, axis=1, keepdims=True)
            passage, item = np.nonzero(close)
            middle = words.first[steps.row[passage]] + (steps.number[passage] + 1) * STEP
            yield from zip(steps.row[passage].tolist(), item.tolist(), middle.tolist(), strict=True)

    def find(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """Text number, item id and share for every item that a text holds."""
        found: dict[tuple[int, int], float] = {}
        for begin, end in slices(texts, SLICE_BYTES):
            words = words_of(texts.slice(begin, end - begin), lower=True)
            if self.short:
                for row in np.flatnonzero(words.counts() < SHORT_WORDS).tolist():
                    for item_id in self.short.get(words.hashes[words.first[row] : words.first[row + 1]].tobytes(), ()):
                        found[begin + row, item_id] = 1.0
            for row, item, middle in self._candidates(words) if self.ids else ():
                key, length = (begin + row, self.ids[item]), len(self.words[item])
                if found.get(key) == 1:
                    continue
                low, high = max(words.first[row], middle - STEP - length), min(words.first[row + 1], middle + STEP + length)
                share = self._share(item, words.hashes[low:high].tolist())
                if share:
                    found[key] = max(share, found.get(key, 0.0))
        return sorted((row, item, share) for (row, item), share in found.items())


def _indexes(docs: DataFrame, benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes over all items that have a word, block by block."""
    items = benchmark.select("item_id", "text").where(r"item_id is not null and text rlike '[^ \\t-\\r]'").distinct()
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    for number in range(blocks):
        rows = sorted(items.where(block == number).collect())
        if rows:
            yield BenchmarkIndex(docs, [row.item_id for row in rows], [row.text for row in rows])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, share) for each item of ``benchmark``
    (item_id, text) that a row of ``docs`` (doc_id, text; more columns are
    ignored) holds; ``share`` is the part of the item's words found in order.
    Null and empty texts and items match nothing; repeated items count once."""
    schema = "doc_id long, item_id long, share double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(docs, benchmark):

        def search(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = index.find(batch.column(1))
                rows, items, shares = zip(*hits, strict=True) if hits else ((), (), ())
                yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64())], names=["doc_id", "item_id", "share"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def _is_clean(texts: str, index: BenchmarkIndex) -> Column:
    @F.arrow_udf("boolean")
    def check(texts: pa.Array) -> pa.Array:
        clean = np.ones(len(texts), dtype=bool)
        clean[[row for row, _, _ in index.find(texts)]] = False
        return pa.array(clean)

    return check(texts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (text and any more columns) without the rows that hold an
    item of ``benchmark``. Null and empty texts stay, repeated rows stay or go
    together, and columns are unchanged."""
    for index in _indexes(docs, benchmark):
        docs = docs.where(_is_clean("text", index))
    return docs


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
