"""Document quality rules judged per host.

Every document is measured against fixed rules. A document that breaks a
base rule (too short, or mostly repeated phrases) is dropped at once.
Failures are then counted per host (``source``), and each host's failure
rate is shrunk towards the overall rate by a beta prior fitted to all
hosts, so a host with few documents is not trusted by chance. Minor faults
(many symbols or many repeated lines) are tolerated only on trusted hosts,
those that clearly fail less often than all hosts together; elsewhere they drop
the document as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.words import SEPARATORS, Words, mix, sequence_hashes, slices, span_hashes, words_of
from tripyard.operators.storage import write_and_read
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINES = 5
# A host is trusted if its shrunk failure rate is at most this share of the overall rate.
TRUSTED_SHARE = 0.9

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINE_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_LINE_BYTES[ord("\n")] = 0


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def _duplicate_lines(words: Words) -> np.ndarray:
    """Lines holding a word that equal an earlier line of their text."""
    texts = len(words.offsets) - 1
    if not len(words.data):
        return np.zeros(texts, dtype=np.int64)
    starts = np.union1d(words.offsets[:-1], np.flatnonzero(words.data == ord("\n")) + 1)
    starts = starts[starts < len(words.data)]
    rows = np.searchsorted(words.offsets, starts, side="right") - 1
    filled = np.add.reduceat(~SEPARATORS[words.data], starts, dtype=np.int64) > 0
    rows, lines = rows[filled], span_hashes(words.data, starts, _LINE_BYTES)[filled]
    _, kept = np.unique(lines ^ mix(rows.astype(np.uint64)), return_index=True)
    return np.bincount(rows, minlength=texts) - np.bincount(rows[kept], minlength=texts)


def _repeated_words(words: Words) -> np.ndarray:
    """Words inside three-word windows that their text holds at least twice."""
    rows, at = words.rows(), np.flatnonzero(words.sequence_starts(3))
    _, place, times = np.unique(sequence_hashes(words.hashes, 3)[at] ^ mix(rows[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    inside = np.zeros(len(rows), dtype=bool)
    for shift in range(3):
        inside[at[times[place] > 1] + shift] = True
    return np.bincount(rows[inside], minlength=len(words.first) - 1)


def measured(texts: Column | str = "text") -> Column:
    """The measures of ``MEASURES`` for each text as one struct. Null texts
    count as empty. Only the texts are sent to Python."""

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def count(texts: pa.Array) -> pa.Array:
        found = []
        for begin, end in slices(texts):
            words = words_of(texts.slice(begin, end - begin))
            characters = ~SEPARATORS[words.data] & ((words.data & 0xC0) != 0x80)
            found.append((words.counts(), _per_text(characters, words.offsets), _per_text(_SYMBOLS[words.data], words.offsets), _duplicate_lines(words), _repeated_words(words)))
        columns = [np.concatenate(parts) for parts in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * len(MEASURES)
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], names=MEASURES)

    # Spark may repeat a deterministic function for every use of its result.
    return count.asNondeterministic()(texts)


def _outcomes(rows: DataFrame) -> DataFrame:
    """``rows`` with the rule outcomes of their measures ``found``."""
    words = F.col("found.n_words")
    failed = (words < MIN_WORDS) | (100 * F.col("found.n_repeat_words") > MAX_REPEAT_PERCENT * words)
    faulty = (100 * F.col("found.n_symbols") > MAX_SYMBOL_PERCENT * words) | (F.col("found.n_dup_lines") > MAX_DUPLICATE_LINES)
    return rows.select("*", failed.alias("base_failed"), faulty.alias("minor_fault"))


def host_rates(documents: DataFrame) -> DataFrame:
    """Documents, failures and shrunk failure rate of every host of
    ``documents`` (host, failed), and whether it is ``trusted``. The beta prior
    has the overall rate as its mean and the variance of the hosts' own rates;
    if they do not vary, it weighs as much as one document."""
    hosts = documents.groupBy("host").agg(F.count("*").alias("n"), F.count_if("failed").alias("n_failed"))
    hosts = write_and_read(hosts, fresh_folder(documents.sparkSession, "host-rates"))
    n, failed, variance = hosts.agg(F.sum("n"), F.sum("n_failed"), F.var_pop(F.col("n_failed") / F.col("n"))).first()
    mean = failed / n if n else 0.0
    weight = max(1.0, mean * (1 - mean) / variance - 1) if variance else 1.0
    return hosts.withColumn("rate", (F.col("n_failed") + mean * weight) / (F.col("n") + weight)).withColumn("trusted", F.col("rate") <= TRUSTED_SHARE * mean)


def _with_verdicts(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with ``found``, the struct
    of its measures, ``base_failed`` and ``kept``. No column of ``docs`` can
    clash with these."""
    rows = _outcomes(docs.select(F.struct("*").alias("doc"), measured().alias("found")))
    measures = _outcomes(docs.select(F.col("source").alias("host"), measured().alias("found")))
    hosts = host_rates(measures.select("host", (F.col("base_failed") | F.col("minor_fault")).alias("failed")))
    trusted = hosts.where("trusted").select("host", "trusted")
    joined = rows.join(trusted, F.col("doc.source").eqNullSafe(F.col("host")), "left")
    return joined.withColumn("kept", ~(F.col("base_failed") | (F.col("minor_fault") & F.col("trusted").isNull())))


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` (text, source and any more columns) with its measures,
    ``base_failed`` and the verdict ``kept``; columns that bear one of these
    names are replaced. Null texts count as empty, documents without a source
    are judged as one host, repeated rows count as often as they occur, and an
    empty table gives no rows."""
    own = [name for name in docs.columns if name not in (*MEASURES, "base_failed", "kept")]
    return _with_verdicts(docs).select(*(F.col("doc")[name].alias(name) for name in own), "found.*", "base_failed", "kept")


def accepted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all columns unchanged."""
    return _with_verdicts(docs).where("kept").select("doc.*")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every stored document."""
    return judge(read_table(spark, folder, "documents").select("doc_id", "text", "source")).select("doc_id", *MEASURES, "base_failed", "kept")
