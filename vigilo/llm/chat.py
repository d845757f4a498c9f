"""Formatting reply trees as training conversations.

Messages reply to messages. Repeated self-joins that double the distance
find every message's way to its root, branches are ranked by score, and each
chosen root-to-leaf path becomes one formatted conversation with a loss mask.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.tables import stored

TURN_OPEN, ROLE_CLOSE, TURN_CLOSE = "<|", "|>", "<|end|>"
# What a text must not hold literally: this template's marks and the control
# strings of common chat templates. A tilde starts an escape.
ESCAPES = [("~", "~0"), ("<|", "~1"), ("|>", "~2"), ("</s>", "~3"), ("<s>", "~4"), ("[INST]", "~5"), ("[/INST]", "~6")]


def escape(text: Column) -> Column:
    """Replace control strings in a text so that it cannot open or close a turn."""
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), text)


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Linear conversations as trees: each row replies to the row before it.

    Rows are ordered by ``turn``, then role and text; repeated rows all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return conversations.select(F.col("conv_id").alias("tree_id"), number.alias("message_id"),
                                F.nullif(number - 1, F.lit(0).cast("long")).alias("parent_id"),
                                "role", "text", F.lit(0.0).alias("score"))


def _ancestor_tables(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of each message's ancestor 1, 2, 4, ... steps up, and the way to the root.

    The second result has ``depth`` (messages on the way, itself included) and
    ``total`` (their summed score) of every message that reaches a root.
    """
    way = stored(links, "reply-links")
    n_messages, hops, step = way.count(), [], 1
    while not way.where(F.col("up").isNotNull()).isEmpty() and step <= n_messages:
        hops.append(way.select("tree_id", "message_id", "up"))
        higher = way.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next_up"),
                            F.col("depth").alias("more_depth"), F.col("total").alias("more_total"))
        ended = way.where(F.col("up").isNull())
        way = stored(way.where(F.col("up").isNotNull()).join(higher, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("next_up").alias("up"),
            (F.col("depth") + F.col("more_depth")).alias("depth"),
            (F.col("total") + F.col("more_total")).alias("total")).unionByName(ended), "reply-links")
        step *= 2
    return hops, way.where(F.col("up").isNull())


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of each tree, one formatted conversation each.

    Takes ``tree_id, message_id, parent_id, role, text, score``; other columns
    are ignored. Branches rank by the mean score of their messages, ties by the
    smaller leaf id. Returns ``tree_id, leaf_id, branch`` (rank from 1),
    ``formatted`` and ``loss_spans`` (start from 0 and length, in characters, of
    every assistant text as it stands in ``formatted``).

    Null roles and texts count as empty, null scores as 0. A message without
    tree or id is left out, and so is one whose replies run in a circle. A
    missing parent makes a message a root. Of several messages with one id
    the smallest is taken.
    """
    fields = ["parent_id", "role", "text", "score"]
    nodes = stored(messages.where(F.col("tree_id").isNotNull() & F.col("message_id").isNotNull())
                   .groupBy("tree_id", "message_id").agg(F.min(F.struct(*fields)).alias("m"))
                   .select("tree_id", "message_id", "m.*"), "reply-nodes")
    ids = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    links = nodes.select("tree_id", "message_id", "parent_id", "score").join(ids, ["tree_id", "parent_id"], "left")
    hops, ways = _ancestor_tables(links.select("tree_id", "message_id", "up", F.lit(1).cast("long").alias("depth"),
                                               F.coalesce("score", F.lit(0.0)).cast("double").alias("total")))
    parents = nodes.select("tree_id", F.col("parent_id").alias("message_id"))
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("depth")), "message_id")
    path = (ways.join(parents, ["tree_id", "message_id"], "left_anti")
            .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
            .select("tree_id", "branch", F.col("message_id").alias("leaf_id"), "message_id", "depth"))
    for k, hop in reversed(list(enumerate(hops))):  # longest first, so that few rows pass through most joins
        here = F.struct("message_id", "depth")
        above = F.struct(F.col("up").alias("message_id"), (F.col("depth") - 2**k).alias("depth"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))
        path = (path.join(hop, ["tree_id", "message_id"], "left")
                .select("tree_id", "branch", "leaf_id", F.explode(both).alias("at"))
                .select("tree_id", "branch", "leaf_id", "at.*"))

    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    turns = path.join(nodes, ["tree_id", "message_id"]).select(
        "tree_id", "branch", "leaf_id", "depth", (role == "assistant").alias("learned"), text.alias("body"),
        F.concat(F.lit(TURN_OPEN), escape(role), F.lit(ROLE_CLOSE)).alias("head"))
    so_far = (Window.partitionBy("tree_id", "branch", "leaf_id").orderBy("depth")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    length = F.char_length("body").cast("long")
    size = F.char_length("head") + length + len(TURN_CLOSE)
    turns = turns.withColumn("span", F.struct(
        (F.sum(size).over(so_far) - len(TURN_CLOSE) - length).alias("start"), length.alias("length")))
    ordered = F.array_sort(F.collect_list(F.struct("depth", "head", "body", "learned", "span")))
    return turns.groupBy("tree_id", "branch", "leaf_id").agg(ordered.alias("turns")).select(
        "tree_id", "leaf_id", "branch",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_CLOSE))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss_spans"))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        unescape(F.substring_index(F.substr(piece, F.lit(len(TURN_OPEN) + 1)), ROLE_CLOSE, 1)).alias("role"),
        unescape(F.substr(piece, F.locate(ROLE_CLOSE, piece, len(TURN_OPEN) + 1) + len(ROLE_CLOSE))).alias("text")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and report, read back from the output, what it holds.

    One row per ``conv_id``: number and digest of its turns, length and digest of
    all text under the loss mask, and the length of the formatted conversation.
    """
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int")))), "")
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_reply_trees(reply_chains(conversations))
            .withColumn("read", read_turns(F.col("formatted"))).withColumn("learned", learned)
            .select(F.col("tree_id").alias("conv_id"), F.size("read").cast("long").alias("n_turns"),
                    F.sha2(lines, 256).alias("turns_sha256"), F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
