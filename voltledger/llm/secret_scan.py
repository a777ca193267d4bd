"""Scans texts for secrets, each distinct text once for each rule.

Texts are addressed by their SHA-256. A ledger keeps, for every such blob, the rule versions
it has been scanned with and what each found; a run scans only the pairs of blob and rule
version that the ledger lacks, then joins the findings of the versions asked for back to
every path and version that holds the blob. Everything is DataFrame work; positions are code points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltledger.session import new_run_dir
from voltledger.sources.sinks import Store, materialise


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are findings of ``kind``."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)
_SPANS = "array<struct<start:int,end:int,rule:string>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, spans {_SPANS}"  # what one run scanned of a blob


def ledger(spark, path: str) -> Store:
    """The ledger of scanned blobs in a folder."""
    return Store(spark, path, "scanned_blobs", schema=LEDGER_SCHEMA)


def rule_spans(text: Column, rule: SecretRule) -> Column:
    """The rule's findings in ``text``, in order.

    Splitting at the matches gives the text between them, so adding up the lengths of
    both gives each match's position.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(rule.name).alias("rule")))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.concat(done["found"], span))
                        .otherwise(done["found"]).alias("found"))

    found = F.aggregate(matches, begin, step, lambda done: done["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(_SPANS))


def scan_secrets(versions: DataFrame, store: Store, rules: Sequence[SecretRule] = RULES,
                 path: str = "doc_id") -> DataFrame:
    """``path``, ``blob`` and ``spans`` (start, end, kind; by start) for every row of ``versions``.

    ``versions`` has one row for each version of each path, with its ``text``; other
    columns are ignored. A null text is scanned as an empty one. Repeated rows and rows
    without a path each get their findings. An empty table gives an empty result.
    """
    names = F.array(*[F.lit(r.name) for r in rules])
    texts = versions.select(F.col(path).alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.unhex(F.sha2("text", 256)))
    scanned = store.read().groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
    complete = scanned.filter(F.size(F.array_except(names, "done")) == 0).select("blob")
    partly = scanned.filter(F.size(F.array_except(names, "done")) > 0)
    # One path stands for each blob that still lacks a rule; only its text is moved.
    lacking = (texts.groupBy("blob").agg(F.min("path").alias("path")).join(complete, "blob", "left_anti")
               .join(partly, "blob", "left").withColumnsRenamed({"path": "owner", "blob": "owned"}))
    fresh = texts.join(lacking.hint("shuffle_hash"),
                       (F.col("blob") == F.col("owned")) & F.col("path").eqNullSafe(F.col("owner")))
    done = F.coalesce("done", F.array().cast("array<string>"))
    parts = [F.when(F.array_contains(done, r.name), F.array().cast(_SPANS)).otherwise(rule_spans(F.col("text"), r))
             for r in rules]
    store.append(fresh.select("blob", F.array_except(names, done).alias("rules"), F.concat(*parts).alias("spans"))
                 .dropDuplicates(["blob"]))
    kinds = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.kind)])
    asked = F.transform(F.filter("spans", lambda s: F.array_contains(names, s["rule"])), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(names, s["rule"]).cast("int").alias("rank"), s["end"].alias("end"),
        kinds[s["rule"]].alias("kind")))
    # Versions scanned in different runs lie in different rows of the ledger. Stored, so that
    # Spark can split the join where very many paths hold one blob.
    found = (store.read().filter(F.size("spans") > 0).select("blob", asked.alias("spans")).groupBy("blob")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")))
    found = materialise(found, new_run_dir(versions.sparkSession, "findings"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return (texts.select("path", "blob").join(found, "blob", "left")
            .select(F.col("path").alias(path), F.lower(F.hex("blob")).alias("blob"), F.coalesce("spans", none).alias("spans")))


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts by kind and all spans as text (``kind:start:end``, comma-joined) for each scanned row."""
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(r.kind) for r in RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
