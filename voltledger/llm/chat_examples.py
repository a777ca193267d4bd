"""Turns conversations into training examples, one for each assistant reply.

An example holds all turns up to a reply and marks only that reply as trainable. Turns
after the last reply get an example of their own without a trainable part, so that the
output holds whole conversations. Control strings inside texts are escaped reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """No ``<|`` is left: each ``<``, any backslashes and ``|`` get one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_in(role: Column) -> Column:
    """A role on one line; ``%`` and line breaks are written as URLs write them."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_examples(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``example``, ``text`` and its trainable range ``loss_start``, ``loss_end`` (code points).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns stand in order of ``turn``, equal ones by role and text; those without a number
    come first. A null role or text is empty. Rows without a ``conv_id`` belong to no
    conversation and are left out. A conversation must fit into one row.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    def head(t: Column) -> Column:
        return F.concat(F.lit(START), _role_in(t["role"]), F.lit("\n"))

    talks = talks.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"), head(t).alias("head"), escape(t["text"]).alias("body"))).alias("turns"))
    # An example ends with each reply, and with the last turn.
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: F.element_at("turns", i)["reply"] | (i == F.size("turns")))
    examples = talks.select("conv_id", "turns", F.posexplode(ends).alias("example", "last"))
    whole = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("last")),
                                     lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "")
    final = F.element_at("turns", F.col("last"))
    stop = F.length("text") - len(END) - 1
    return (examples.select("conv_id", "example", whole.alias("text"), final["reply"].alias("reply"),
                            F.length(final["body"]).alias("size"))
            .select("conv_id", "example", "text",
                    F.when(F.col("reply"), stop - F.col("size")).otherwise(stop).alias("loss_start"),
                    stop.alias("loss_end")))


def read_examples(examples: DataFrame) -> DataFrame:
    """Conversations read back from their examples.

    Returns ``conv_id``, ``turns`` (role and text of each), ``losses`` (the trainable texts
    in order) and ``formatted_chars``, the length of all examples together.
    """
    marked = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    talks = examples.select(
        "conv_id", "example", "text",
        F.when(F.col("loss_end") > F.col("loss_start"), unescape(marked)).otherwise("").alias("loss"),
    ).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"))
    pieces = F.filter(F.split("text", r"<\|im_end\|>\n", -1), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(_role_out(F.substring(role, F.lit(len(START) + 1), F.length(role))).alias("role"),
                        unescape(F.substring(piece, F.length(role) + 2, F.length(piece))).alias("text"))

    return talks.select("conv_id", F.transform(pieces, turn).alias("turns"),
                        F.col("losses.loss").alias("losses"), "formatted_chars")


def chat_digests(talks: DataFrame) -> DataFrame:
    """Turn counts and SHA-256 digests of the turns and of the trainable text of each conversation."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("losses", "")
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
