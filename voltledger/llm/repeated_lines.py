"""Removes passages that repeat earlier ones, within a document or across documents.

Texts are laid out in short lines: a line ends with a line break, after punctuation and
after a long word, so that a passage breaks alike wherever it stands in a paragraph.
Every three consecutive lines form a window. Windows found more than once are marked
everywhere but at their first place; marked lines that adjoin form one passage, which is
removed. Everything is DataFrame work, and only hashes of windows
are compared across documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltledger.session import new_run_dir
from voltledger.sources.sinks import materialise

# A line ends with the white space that precedes a word and follows a line break, punctuation
# or a word of ten or more characters.
_ENDS = r"(?:(?<=\n)|(?<=[.!?,;:]\s)|(?<=\S{10}\s))(?=\S)"
LINE_END = r"\s" + _ENDS  # takes that white space away; several times faster
LINE_START = r"(?<=\s)" + _ENDS  # keeps it
WINDOW = 3
LEAST_WORDS = 0  # of a passage that is removed; a larger number keeps common phrases and notices


def _row() -> Column:
    """What tells documents apart: their id and, should several texts share it, a hash of the text."""
    return F.struct("doc_id", F.hash("text").alias("text"))


def _windows(texts: DataFrame) -> DataFrame:
    """``row``, ``at`` and ``window``, the hash of the lines ``at`` .. ``at + 2``."""
    hashes = texts.select("row", F.transform(F.split("text", LINE_END, -1), lambda x: F.xxhash64(F.rtrim(x))).alias("lines"))
    ahead = [F.slice("lines", k + 1, F.greatest(F.size("lines") - WINDOW + 1, F.lit(0))).alias(f"line{k}")
             for k in range(WINDOW)]
    return hashes.select("row", F.posexplode(F.transform(
        F.arrays_zip(*ahead), lambda z: F.xxhash64(*[z[f"line{k}"] for k in range(WINDOW)]))).alias("at", "window"))


def remove_repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every document with its ``text`` cleared of repeated passages, and ``removed_words``.

    ``documents`` needs ``doc_id`` and ``text``; its other columns come back as they are, but
    for an earlier ``removed_words``.
    The first place of a passage is that with the smallest ``doc_id``, and the earliest
    within a text. Repeated rows count as one document and are all kept; different texts under
    one id are documents of their own. Rows without an id and null texts come back unchanged.
    """
    windows = _windows(documents.filter(F.col("doc_id").isNotNull()).select(_row().alias("row"), "text"))
    # Stored, so that Spark can split the join where a window is very common.
    repeated = materialise(
        windows.groupBy("window").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").drop("n"), new_run_dir(documents.sparkSession, "repeated-windows"))
    # A window's first document keeps its first place there; ``own`` is set only for that document.
    places = (windows.join(repeated, "window")
              .select("row", F.struct(F.when(F.col("row") == F.col("first"), F.col("window")).alias("own"), "at").alias("place"))
              .groupBy("row").agg(F.sort_array(F.collect_set("place")).alias("places")))
    later = F.filter("places", lambda x, i: x["own"].isNull() | (F.get("places", i - 1)["own"] == x["own"]))
    starts = places.select("row", F.sort_array(F.transform(later, lambda x: x["at"])).alias("starts"))
    # Windows that overlap or adjoin form one passage.
    opens = F.filter("starts", lambda x, i: (i == 0) | (x - F.get("starts", i - 1) > WINDOW))
    closes = F.filter("starts", lambda x, i: (i == F.size("starts") - 1) | (F.get("starts", i + 1) - x > WINDOW))
    passages = (starts.filter(F.size("starts") > 0)
                .select("row", F.zip_with(opens, closes, lambda a, b: F.struct(
                    a.alias("start"), (b - a + WINDOW).alias("size"))).alias("passages")).hint("shuffle_hash"))
    own = [c for c in documents.columns if c != "removed_words"]
    rows = (documents.select(F.struct(*[f"`{c}`" for c in own]).alias("doc"), _row().alias("row")).join(passages, "row", "left")
            .withColumn("lines", F.when(F.col("passages").isNotNull(), F.split("doc.text", LINE_START, -1))))
    text, kept = F.col("doc.text"), F.col("kept")
    cleaned = F.when(F.col("lines").isNotNull(), _without(F.col("lines"), F.col("passages"), least_words))
    # Exploding one value keeps Spark from working it out again for every column and filter that uses it.
    return rows.select("doc", F.explode(F.array(cleaned)).alias("kept")).select(*[F.coalesce(kept["text"], text).alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in own],
             F.coalesce(kept["removed"], F.lit(0)).cast("long").alias("removed_words"))


def _without(lines: Column, passages: Column, least_words: int) -> Column:
    """The lines joined without those ``passages`` (first line, number of lines) that have at least ``least_words`` words."""
    parts = F.transform(passages, lambda p: F.struct(p["start"].alias("start"), p["size"].alias("size"), F.size(
        F.split(F.array_join(F.slice(lines, p["start"] + 1, p["size"]), ""), r"\s(?=\S)")).alias("words")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"), F.lit(0).alias("removed"))

    def step(done: Column, p: Column) -> Column:
        return F.struct((p["start"] + p["size"]).alias("at"),
                        F.concat(done["kept"], F.slice(lines, done["at"] + 1, p["start"] - done["at"])).alias("kept"),
                        (done["removed"] + p["words"]).alias("removed"))

    return F.aggregate(F.filter(parts, lambda p: p["words"] >= least_words), begin, step, lambda done: F.struct(
        F.array_join(F.concat(done["kept"], F.slice(lines, done["at"] + 1, F.size(lines))), "").alias("text"),
        done["removed"].alias("removed")))
