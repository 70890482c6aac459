"""Declared column and row rules checked in one scan.

A rule is a name and a boolean test. As with SQL CHECK constraints a rule
passes when its test is true *or NULL*; only a false test is a violation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    test: Column

    def broken(self) -> Column:
        return ~F.coalesce(self.test, F.lit(True))


def not_null(column: str, name: str | None = None) -> Rule:
    return Rule(name or f"{column}_not_null", F.col(column).isNotNull())


def max_length(column: str, limit: int, name: str | None = None) -> Rule:
    """At most ``limit`` characters (not bytes)."""
    return Rule(name or f"length_{column}", F.length(column) <= limit)


def one_of(column: str, values, name: str | None = None) -> Rule:
    """Exact membership: case and surrounding spaces matter."""
    return Rule(name or f"{column}_check", F.col(column).isin(list(values)))


def broken_rules(rules: list[Rule]) -> Column:
    """Array of the names of the rules a row breaks (empty when none)."""
    flags = F.array(*[F.when(r.broken(), F.lit(r.name)) for r in rules])
    return F.filter(flags, lambda x: x.isNotNull())


def passes_all(rules: list[Rule]) -> Column:
    return reduce(lambda a, b: a & b, [F.coalesce(r.test, F.lit(True)) for r in rules])


def violations(df: DataFrame, id_columns: list, rules: list[Rule], rule_column: str = "rule") -> DataFrame:
    """One row per input row and broken rule: the id columns plus the rule name.

    Repeated input rows give repeated output rows. The whole check is one
    narrow scan: no shuffle.
    """
    ids = [F.col(c) if isinstance(c, str) else c for c in id_columns]
    return df.select(*ids, F.explode(broken_rules(rules)).alias(rule_column))


def split_valid(df: DataFrame, rules: list[Rule], reasons_column: str = "broken_rules"):
    """(valid rows, rejected rows with the array of broken rule names).

    The valid side is a plain conjunction of the tests, so its NOT NULL
    parts reach the Parquet scan; only rejected rows build the name array."""
    ok = passes_all(rules)
    valid = df.where(ok)
    rejected = df.where(~ok).withColumn(reasons_column, broken_rules(rules))
    return valid, rejected
