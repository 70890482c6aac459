"""Secret scans over every version of every file, each content once.

A version's text is addressed by its SHA-256, its blob. A ledger keeps the
pairs of blob and rules version that were scanned, with the secrets found.
A scan reads only the blobs that the ledger has not seen under the current
rules; findings are then joined back to all paths that hold the blob. A
file copied a thousand times is scanned once, and a later run over the
same history scans only what is new.

Everything is built-in Spark SQL. Positions follow from the lengths of the
matches and of the text between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripyard.operators.storage import append_table, read_or_empty
from tripyard.session import fresh_folder
from tripyard.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A pattern; ``value`` is the group that must have ``least`` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value=2, least=6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
# Change it with the rules; known blobs are then scanned again.
RULES_VERSION = 1

LEDGER_SCHEMA = "blob string, rules_version int"
FINDING_SCHEMA = "blob string, rules_version int, spans array<struct<start:int,place:int,end:int>>"


def _lengths(texts: Column) -> Column:
    return F.transform(texts, F.length)


def _matches(rule: Rule) -> Column:
    """Lengths of the matches, of their values and of the text before each."""
    pattern = F.lit(rule.pattern)
    return F.when(
        F.rlike("text", pattern),
        F.arrays_zip(
            _lengths(F.split("text", rule.pattern, -1)).alias("gap"),
            _lengths(F.regexp_extract_all("text", pattern, F.lit(0))).alias("whole"),
            _lengths(F.regexp_extract_all("text", pattern, F.lit(rule.value))).alias("value"),
        ),
    )


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """Secrets in each of ``blobs`` (blob, text) that has any: spans of rule
    place, start and end in code points, by start and then by rule."""
    rules = F.explode(F.array(*(F.struct(F.lit(place).alias("place"), F.lit(rule.least).alias("least"), _matches(rule).alias("matches")) for place, rule in enumerate(RULES))))
    found = blobs.select("blob", rules.alias("rule")).where("rule.matches is not null")
    each = found.select("blob", "rule.place", "rule.least", F.posexplode("rule.matches").alias("turn", "match")).where("match.whole is not null")
    before = Window.partitionBy("blob", "place").orderBy("turn")
    end = F.sum(F.col("match.gap") + F.col("match.whole")).over(before).cast("int")
    spans = each.withColumn("end", end).where(F.col("match.value") >= F.col("least"))
    span = F.struct((F.col("end") - F.col("match.whole")).alias("start"), "place", "end")
    return spans.groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def scan_new_versions(versions: DataFrame, ledger: str) -> None:
    """Scan the blobs of ``versions`` (text and any more columns) that the
    ledger at that path does not hold under the current rules. Findings are
    written before the ledger's entries, so a scan that broke off is done
    again; its findings may then stand twice and are read once."""
    spark = versions.sparkSession
    known = read_or_empty(spark, f"{ledger}/scanned", LEDGER_SCHEMA).where(F.col("rules_version") == RULES_VERSION)
    addressed = versions.select(_blob().alias("blob"), "text").where("text is not null")
    version = F.lit(RULES_VERSION).alias("rules_version")
    # Copies of one text meet before the shuffle, so a frequent one is no large group.
    new = addressed.dropDuplicates(["blob"]).join(known, "blob", "left_anti")
    append_table(scan_blobs(new).select("blob", version, "spans"), f"{ledger}/findings")
    append_table(addressed.select("blob").distinct().join(known, "blob", "left_anti").select("blob", version), f"{ledger}/scanned")


def _blob() -> Column:
    return F.sha2("text", 256)


def secrets_by_version(versions: DataFrame, ledger: str) -> DataFrame:
    """``versions`` with the spans (kind, start, end) that the ledger holds
    for their content under the current rules; an empty list if none, also
    for null and empty texts. A column named ``spans`` is replaced."""
    findings = read_or_empty(versions.sparkSession, f"{ledger}/findings", FINDING_SCHEMA).where(F.col("rules_version") == RULES_VERSION)
    findings = findings.groupBy(F.col("blob").alias("found_blob")).agg(F.max("spans").alias("found"))
    kinds = F.array(*(F.lit(rule.kind) for rule in RULES))
    named = F.transform("found", lambda s: F.struct(F.get(kinds, s["place"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    addressed = versions.drop("spans").withColumn("version_blob", _blob())
    return addressed.join(findings, F.col("version_blob") == F.col("found_blob"), "left").withColumn("spans", F.coalesce(named, empty)).drop("version_blob", "found_blob", "found")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _joined(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the stored documents: counts of the three basic kinds, the
    SHA-256 of their joined spans, and all spans. The ledger is a new one."""
    docs, ledger = read_table(spark, folder, "documents").select("doc_id", "text"), fresh_folder(spark, "secret-ledger")
    scan_new_versions(docs, ledger)
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    found = secrets_by_version(docs, ledger)
    return found.select("doc_id", *counts, F.sha2(_joined(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), _joined("spans").alias("spans"))
