"""Manually maintained rules: name corrections, username fixes, cancelled activities and more."""

import json
import zlib
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.columns import quote_columns, require_columns
from musterbook.operators.lookups import Lookup
from musterbook.sources.csv_tables import CSV_DIALECT

# Rules within these limits are inlined into the query plan, which avoids a join on each use.
MAX_INLINED_RULES = 2_000
MAX_INLINED_RULE_LENGTH = 1_000


class Rules:
    """Applies manual rules of a given kind to a column.

    A rule matches values exactly equal to its ``original``. If several match, the lowest ``rule_id``
    takes precedence. Rules with a null ``corrected`` value are ignored, and corrections are not chained.
    Applying rules never duplicates rows.

    Small rule sets are inlined as literals in the query plan. Larger ones use a ``Lookup``, with the same result.
    """

    def __init__(self, rules_df: DataFrame, inline_limit: int = MAX_INLINED_RULES):
        self._table = rules_df
        self._inline_limit = inline_limit
        self._all = _collect_if_small(rules_df, inline_limit)
        self._targets = cache(self._find_targets)

    def of_kind(self, kind: str) -> DataFrame:
        """Return all rules of the given kind, including duplicates and rules that have no effect."""
        return self._table.filter(F.col("kind") == kind)

    def in_effect(self, kind: str) -> DataFrame:
        """Return the ``corrected`` value and ``rule_id`` of the effective rule for each ``original``."""
        corrections_df = self.of_kind(kind).filter(F.col("corrected").isNotNull())
        return corrections_df.groupBy("original").agg(
            F.min_by("corrected", "rule_id").alias("corrected"),
            F.min("rule_id").alias("rule_id"),
        )

    def correct(
        self, df: DataFrame, kind: str, column: str, otherwise: Column | None = None
    ) -> DataFrame:
        """Apply corrections to ``column``. Unmatched values are kept, or replaced with ``otherwise`` if given."""
        fallback = F.col(column) if otherwise is None else otherwise
        lookup = self._targets(kind, "corrected")
        if isinstance(lookup, dict):
            return df.withColumn(
                column, F.coalesce(_constant_lookup(column, lookup), fallback)
            )
        joined_df = lookup.add_to(df, column, "_corrected")
        return joined_df.withColumn(column, F.coalesce("_corrected", fallback)).drop(
            "_corrected"
        )

    def flag_listed(
        self, df: DataFrame, kind: str, column: str, flag_column: str
    ) -> DataFrame:
        """Add a boolean column indicating whether ``column`` matches the ``original`` of any rule of this kind."""
        lookup = self._targets(kind, "original")
        if isinstance(lookup, dict):
            return df.withColumn(
                flag_column, _constant_lookup(column, lookup).isNotNull()
            )
        return lookup.add_to(df, column, flag_column).withColumn(
            flag_column, F.col(flag_column).isNotNull()
        )

    def _find_targets(self, kind: str, target: str) -> dict[str, str] | Lookup:
        """Map each ``original`` of this kind to its first non-null value of column ``target``, by ``rule_id``."""
        rules = (
            _collect_if_small(self.of_kind(kind), self._inline_limit)
            if self._all is None
            else self._all
        )
        if rules is None:
            non_null_df = self.of_kind(kind).dropna(subset=target)
            return Lookup(
                non_null_df.groupBy("original").agg(F.min_by(target, "rule_id"))
            )
        return {
            rule.original: rule[target]
            for rule in reversed(rules)
            if rule.kind == kind and rule[target] is not None
        }


def read_rule_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``manual_rules`` table from a single CSV file, assigning rule IDs in row order.

    The columns ``kind``, ``original`` and ``corrected`` are required. Manually added members may also
    have ``investment_level``, ``member_group`` and ``member_status``.
    """
    sheet_df = spark.read.options(**CSV_DIALECT).csv(path, header=True, multiLine=True)
    require_columns(
        sheet_df.columns, ("kind", "original", "corrected"), f"the rule sheet {path}"
    )
    traits = (
        (F.col(name) if name in sheet_df.columns else F.lit(None).cast("string")).alias(
            name
        )
        for name in ("investment_level", "member_group", "member_status")
    )
    rule_id = (F.monotonically_increasing_id() + 1).alias("rule_id")
    rules_df = sheet_df.select(
        rule_id,
        "kind",
        "original",
        "corrected",
        F.struct(*traits).alias("member_traits"),
    )
    return rules_df.dropna(subset=["kind", "original"])


def _collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect the rules in ``rule_id`` order, or return None if they exceed the count or length limit."""
    length_check = (
        f"length(concat_ws('', kind, original, corrected)) <= {MAX_INLINED_RULE_LENGTH}"
    )
    rows = df.selectExpr(
        f"if({length_check}, struct(rule_id, kind, original, corrected), null)"
    ).take(limit + 1)
    rules = [row[0] for row in rows]
    if len(rules) > limit or None in rules:
        return None
    return sorted(
        (rule for rule in rules if rule.original is not None),
        key=lambda rule: rule.rule_id,
    )


def _constant_lookup(column: str, mapping: dict[str, str]) -> Column:
    """Build an expression that looks up ``column`` in ``mapping``. Spark map lookups are linear scans, so entries
    are hash-bucketed into small maps. Quotes and dollar signs are escaped because they are special in Spark SQL.
    """
    buckets: list[dict[str, str]] = [{} for _ in range(len(mapping) // 8 + 1)]
    for original, target in mapping.items():
        buckets[zlib.crc32(original.encode()) % len(buckets)][original] = target
    buckets_json = json.dumps(buckets).replace("'", r"\u0027").replace("$", r"\u0024")
    buckets_sql = f"from_json(r'{buckets_json}', 'array<map<string, string>>')"
    key_sql = quote_columns(column)
    return F.expr(
        f"try_element_at(get({buckets_sql}, int(crc32(binary({key_sql})) % {len(buckets)})), {key_sql})"
    )
