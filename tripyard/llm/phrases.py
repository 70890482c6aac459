"""Phrases whose words occur together far more often than apart.

Counts are kept as streams of sorted phrases, one for each length, and
joined by merging:

1. Phrases are counted length by length. A phrase can only be frequent if
   the phrases one word shorter at its start and at its end are, so each
   pass over the texts leaves out all others. A bitmap of bounded size
   says which shorter phrases are frequent; where it errs, a rare phrase is
   counted in vain.
2. In prefix order a phrase lies next to the phrase without its last word,
   in suffix order next to the one without its first. Merging each stream
   with the next shorter one in both orders gives the counts of all left
   and right parts, and in the other direction the best extension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripyard.llm.words import Words, mix, sequence_hashes, slices, words_of
from tripyard.operators.storage import write_and_read
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table

MAX_WORDS = 4
MIN_COUNT = 30
BEST = 2000
SCORE_SCALE = 2_000_000
# A phrase is dropped if a longer one around it has this share of its count.
ABSORBED_PERCENT = 80
# Bits for each frequent phrase, and the largest bitmap that tasks are sent (32 MB).
BITS_PER_PHRASE = 16
MAX_BITS = 1 << 28
# Phrases sent to Spark in one batch.
BATCH_PHRASES = 1 << 17

BREAKS = np.zeros(256, dtype=bool)
BREAKS[list(b".,;:!?\n\v\f\r")] = True
GAPS = BREAKS.copy()
GAPS[list(b" \t")] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER[GAPS] = ord(" ")


class Bitmap:
    """A set of 64-bit keys by their lowest bits; may hold more than it was given."""

    def __init__(self, keys: DataFrame, size: int):
        bits = 1 << max(15, min(MAX_BITS, size * BITS_PER_PHRASE).bit_length())
        self.mask, self.data = np.uint64(min(bits, MAX_BITS) - 1), np.zeros(min(bits, MAX_BITS) // 8, dtype=np.uint8)
        place = F.col("key").bitwiseAND(int(self.mask)) + 1
        blocks = keys.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        for block, held in blocks.collect():
            self.data[(block - 1) * len(held) : block * len(held)] = np.frombuffer(held, np.uint8)

    def find(self, keys: np.ndarray) -> np.ndarray:
        place = keys & self.mask
        return (self.data[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _pieces(words: Words) -> np.ndarray:
    """Number of the piece that each word lies in; pieces end at a break or
    with their text."""
    broken = np.zeros(len(words.data) + 1, dtype=np.int64)
    np.cumsum(BREAKS[words.data], out=broken[1:])
    return broken[words.starts] + words.rows()


def _spelled(words: Words, at: np.ndarray, length: int) -> Iterator[tuple[slice, pa.Array]]:
    """The phrases of ``length`` words starting at the words ``at``, in lower
    case and with single spaces, batch by batch."""
    kept = ~GAPS[words.data]
    kept[words.ends[words.ends < len(kept)]] = True
    text, place = _LOWER[words.data[kept]], np.zeros(len(kept) + 1, dtype=np.int64)
    np.cumsum(kept, out=place[1:])
    begins, ends = place[words.starts[at]], place[words.ends[at + length - 1]]
    for low in range(0, len(at), BATCH_PHRASES):
        part = slice(low, low + BATCH_PHRASES)
        sizes = ends[part] - begins[part]
        offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
        np.cumsum(sizes, out=offsets[1:])
        letters = text[np.arange(offsets[-1]) + np.repeat(begins[part] - offsets[:-1], sizes)]
        yield part, pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))


def _language_keys(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in coded.dictionary.to_pylist()]
    return np.array(keys, dtype=np.uint64)[coded.indices.to_numpy()]


def count_phrases(docs: DataFrame, length: int, shorter: Bitmap | None = None) -> DataFrame:
    """Occurrences of every phrase of ``length`` words in ``docs`` (lang,
    text): lang, phrase and a. With ``shorter``, phrases that begin or
    end with a phrase outside of it are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                langs = batch.column(0).slice(begin, end - begin)
                words = words_of(batch.column(1).slice(begin, end - begin), lower=True, separators=GAPS)
                if len(words.hashes) < length:
                    continue
                rows, pieces, last = words.rows(), _pieces(words), len(words.hashes) - length + 1
                own = mix(_language_keys(langs))[rows]
                whole = pieces[:last] == pieces[length - 1 :]
                if shorter:
                    known = shorter.find(mix(sequence_hashes(words.hashes, length - 1) + own))
                    whole &= known[:last] & known[1 : last + 1]
                at = np.flatnonzero(whole)
                _, first, times = np.unique(mix(sequence_hashes(words.hashes, length)[at] + own[at]), return_index=True, return_counts=True)
                at = at[first]
                for part, phrases in _spelled(words, at, length):
                    yield pa.record_batch([langs.take(pa.array(rows[at[part]])), phrases, pa.array(times[part], pa.int64())], names=["lang", "phrase", "a"])

    found = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, a long")
    return found.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def phrase_keys(phrases: DataFrame, length: int) -> DataFrame:
    """The key by which ``count_phrases`` looks for each of ``phrases`` (lang,
    phrase). Made for frequent phrases only, it need not be shuffled for all."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column(1), lower=True, separators=GAPS)
            keys = mix(sequence_hashes(words.hashes, length)[words.first[:-1]] + mix(_language_keys(batch.column(0)))) if len(batch) else np.zeros(0, np.uint64)
            yield pa.record_batch([pa.array(keys.view(np.int64))], names=["key"])

    return phrases.select("lang", "phrase").mapInArrow(hashed, "key long")


def count_streams(docs: DataFrame, longest: int, least: int) -> list[DataFrame]:
    """Counts of the single words of ``docs``, all of them, then of the phrases
    of 2 to ``longest`` words that occur ``least`` times or more."""
    folder = fresh_folder(docs.sparkSession, "phrase-counts")
    streams = [write_and_read(count_phrases(docs, 1), f"{folder}/1")]
    for length in range(2, longest + 1):
        frequent = streams[-1].where(F.col("a") >= least)
        counted = count_phrases(docs, length, Bitmap(phrase_keys(frequent, length - 1), frequent.count()))
        streams.append(write_and_read(counted.where(F.col("a") >= least), f"{folder}/{length}"))
    return streams


def _without_last(length: int) -> Column:
    return F.substring_index("phrase", " ", length - 1)


def _without_first(length: int) -> Column:
    return F.substring_index("phrase", " ", 1 - length)


def _beside(shorter: DataFrame, part: str) -> DataFrame:
    """A stream of shorter phrases, to be merged with the next longer one."""
    names = {"phrase": part, "a": f"{part}_a", "lefts": f"{part}_lefts", "rights": f"{part}_rights"}
    return shorter.select("lang", *(F.col(name).alias(new) for name, new in names.items())).hint("merge")


def collocations(docs: DataFrame, best: int = BEST, least: int = MIN_COUNT, longest: int = MAX_WORDS) -> DataFrame:
    """The ``best`` phrases of each language of ``docs`` (lang, text; more
    columns are ignored): lang, rank, phrase, its count a, the counts l and r
    of its parts at the weakest cut, the language's words n and the score.

    A-Z are read as a-z. Phrases have 2 to ``longest`` words, occur ``least``
    times or more and don't cross punctuation or line ends. The score is
    ``SCORE_SCALE * a / (l + r)``, rounded down, at the cut where it is lowest
    (the first of equals). Phrases that mostly occur inside one longer phrase
    are dropped. Null and empty texts hold no words, rows without a language
    belong to ``und``, repeated rows count as often as they occur, and a table
    without frequent phrases gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    singles, *streams = count_streams(docs, longest, least)
    totals = singles.groupBy("lang").agg(F.sum("a").alias("n"))
    none = F.array().cast("array<bigint>")
    shorter = singles.where(F.col("a") >= least).select("lang", "phrase", "a", none.alias("lefts"), none.alias("rights"))
    phrases, folder = [], fresh_folder(docs.sparkSession, "phrase-parts")
    for length, stream in enumerate(streams, 2):
        parts = stream.select("lang", "phrase", "a", _without_last(length).alias("head"), _without_first(length).alias("tail"))
        if phrases:
            around = parts.select("lang", "a", F.explode(F.array("head", "tail")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
            phrases[-1] = phrases[-1].join(around.hint("merge"), ["lang", "phrase"], "left").where(
                F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a"))
            ).drop("longer")
        merged = parts.join(_beside(shorter, "head"), ["lang", "head"]).join(_beside(shorter, "tail"), ["lang", "tail"])
        lefts, rights = F.concat("head_lefts", F.array("head_a")), F.concat(F.array("tail_a"), "tail_rights")
        shorter = write_and_read(merged.select("lang", "phrase", "a", lefts.alias("lefts"), rights.alias("rights")), f"{folder}/{length}")
        phrases.append(shorter)
    found = phrases[0]
    for more in phrases[1:]:
        found = found.unionByName(more)
    # Of cuts with the lowest score, the first.
    cuts = F.transform(F.arrays_zip("lefts", "rights"), lambda cut, k: F.struct(_score(cut["lefts"], cut["rights"]).alias("score"), k.alias("k"), cut["lefts"].alias("l"), cut["rights"].alias("r")))
    scored = found.select("lang", "phrase", "a", F.array_min(cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _score(left: Column, right: Column) -> Column:
    """Rounded down exactly, also where the product passes 64 bits."""
    product, parts = F.lit(SCORE_SCALE).cast("decimal(10,0)") * F.col("a").cast("decimal(20,0)"), (left + right).cast("decimal(20,0)")
    return ((product - product % parts) / parts).cast("long")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of the stored documents, by language."""
    return collocations(read_table(spark, folder, "documents"))
