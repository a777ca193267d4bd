"""Constraint checks over the billing tables, returned as findings.

Parquet cannot enforce NOT NULL, CHECK, UNIQUE or FOREIGN KEY, so each rule becomes
a job whose result is one row per violation: ``(table_name, rule, row_id, value)``,
``row_id`` being the offending row's id. Exact repeated input rows give one finding.

Each table is read once per check: the rules of a check become an array of
candidate findings per row, and ``explode`` keeps the ones that fire. Orphan
references are found on the distinct keys first (a small set), which is stored and
then sent to the rows when it is small, so the largest table is never shuffled on a
skewed key just to be checked.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltledger.session import new_run_dir
from voltledger.sources.schemas import DOMAINS, FOREIGN_KEYS, MAX_LENGTHS, REQUIRED, UNIQUE

FINDING_COLUMNS = ["table_name", "rule", "row_id", "value"]


def _union(frames: list[DataFrame], spark) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], "table_name string, rule string, row_id bigint, value string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _exploded(df: DataFrame, table: str, candidates: list) -> DataFrame:
    """One finding per candidate struct(rule, value) that is not null."""
    found = F.explode(F.array_compact(F.array(*candidates))).alias("_f")
    return df.select(F.col("id").alias("row_id"), found).select(
        F.lit(table).alias("table_name"), F.col("_f.rule").alias("rule"), "row_id", F.col("_f.value").alias("value"))


def _not_null_rules(table: str) -> list:
    return [F.when(F.col(c).isNull(), F.struct(F.lit(f"not_null:{c}").alias("rule"),
                                                F.lit(None).cast("string").alias("value")))
            for c in REQUIRED.get(table, ())]


def _domain_rules(table: str) -> list:
    return [F.when(~F.col(c).isin(list(allowed)), F.struct(F.lit(f"domain:{c}").alias("rule"),
                                                          F.col(c).cast("string").alias("value")))
            for c, allowed in DOMAINS.get(table, {}).items()]


def _length_rules(table: str) -> list:
    return [F.when(F.length(c) > n, F.struct(F.lit(f"length:{c}").alias("rule"), F.col(c).alias("value")))
            for c, n in MAX_LENGTHS.get(table, {}).items()]


def row_fault(table: str) -> Column:
    """The first kind of row-local rule that a row breaks: 'NULL', 'DOMAIN' or 'LENGTH'; else null."""
    kinds = (("NULL", _not_null_rules), ("DOMAIN", _domain_rules), ("LENGTH", _length_rules))
    return F.coalesce(*[F.when(rule.isNotNull(), F.lit(kind)) for kind, rules in kinds for rule in rules(table)])


def _row_checks(tables: Mapping[str, DataFrame], *rule_sets) -> DataFrame:
    """Findings of rules that look at one row at a time: one pass over each table."""
    frames = []
    for table, df in tables.items():
        cands = [c for rules in rule_sets for c in rules(table)]
        if cands:
            frames.append(_exploded(df, table, cands))
    return _union(frames, next(iter(tables.values())).sparkSession).distinct()


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls in required columns: rule 'not_null:<column>', value null."""
    return _row_checks(tables, _not_null_rules)


def check_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values outside their allowed list, compared exactly; null passes."""
    return _row_checks(tables, _domain_rules)


def check_bounds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Strings longer than their declared maximum, in characters."""
    return _row_checks(tables, _length_rules)


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose key value another row holds too; null keys never duplicate.

    Counting runs as a partial aggregation, so a hot key costs one row per task.
    """
    frames = []
    for table, keys in UNIQUE.items():
        if table not in tables:
            continue
        df = tables[table]
        for key in keys:
            cols = list(key)
            present = df.filter(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False)) if len(cols) > 1 \
                else df.filter(F.col(cols[0]).isNotNull())
            dups = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
            value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
            rule = F.lit("unique:" + ",".join(cols))
            if cols == ["id"]:
                hits = dups.select(F.col("id").alias("row_id"), value.alias("value"))
            else:
                hits = present.join(dups, cols, "left_semi").select(F.col("id").alias("row_id"), value.alias("value"))
            frames.append(hits.select(F.lit(table).alias("table_name"), rule.alias("rule"), "row_id", "value"))
    return _union(frames, next(iter(tables.values())).sparkSession).distinct()


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``key`` matches no ``parent_key``."""
    return child.join(missing_keys(child, key, parent, parent_key), key, "left_semi")


def missing_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """The distinct non-null values of ``key`` that match no ``parent_key``, as a stored table.

    Spark knows the size of a stored table when it plans the next join, so the few keys are
    sent to the rows of a large child table and its rows stay where they are.
    """
    keys = child.filter(F.col(key).isNotNull()).select(key).distinct()
    missing = keys.join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")
    path = new_run_dir(child.sparkSession, "missing-keys")
    missing.write.parquet(path)
    return child.sparkSession.read.schema(missing.schema).parquet(path)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """References to rows that do not exist: rule 'fk:<column>', value the key as text."""
    frames = []
    for child, key, parent, parent_key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        hits = orphans(tables[child], key, tables[parent], parent_key)
        frames.append(hits.select(F.lit(child).alias("table_name"), F.lit(f"fk:{key}").alias("rule"),
                                  F.col("id").alias("row_id"), F.col(key).cast("string").alias("value")))
    return _union(frames, next(iter(tables.values())).sparkSession).distinct()


def validate_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every not-null, domain, uniqueness, reference and length finding, without repeats.

    The row-local rules share one pass per table; keys and references need their own
    aggregation and join.
    """
    parts = [_row_checks(tables, _not_null_rules, _domain_rules, _length_rules),
             check_unique(tables), check_foreign_keys(tables)]
    return _union(parts, parts[0].sparkSession).distinct()


def finding_counts(findings: DataFrame) -> DataFrame:
    return findings.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("findings"))
