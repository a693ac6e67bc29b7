"""Reply trees to training conversations: the best branches, marked up for a chat model.

A tree's branches run from its root to messages without replies.  They are found by self-joins
whose steps double: a message's parent, then its ancestors 2, 4, 8 ... above.  So the number of
joins grows with the logarithm of the depth, and only numbers are joined.  Branches are ranked
by the sum of their messages' scores, and each one chosen becomes one conversation.

A conversation is a list of segments whose texts, joined, are the training text.  ``loss`` tells
which of them a model learns to write.  Texts cannot forge a mark of the template: every ``<|``
within them gets a backslash between its signs, and one that has backslashes there gets one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridseries.llm.common import saved
from gridseries.operators.joins import broadcast_if_small

TURN, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _ancestors(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of ``tree``, ``message`` and its ``ancestor`` 1, 2, 4, 8 ... above, while there are any;
    and a last one, with the messages whose way up has no end."""
    known = links.select("tree", F.col("message").alias("parent"))
    table = saved(links.select("tree", "message", "parent").join(known, ["tree", "parent"])
                  .select("tree", "message", F.col("parent").alias("ancestor")))
    tables, rows = [], table.count()
    # No way up is longer than there are links, unless it runs in a circle.
    for _ in range(rows.bit_length() + 1):
        if table.isEmpty():
            break
        tables.append(table)
        higher = table.select("tree", F.col("message").alias("ancestor"), F.col("ancestor").alias("higher"))
        table = saved(table.join(broadcast_if_small(higher), ["tree", "ancestor"])
                      .select("tree", "message", F.col("higher").alias("ancestor")))
    return tables, table


def best_branches(links: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the best ``branches`` of each tree: ``tree``, ``branch`` (its last message),
    ``rank`` from 1, ``above`` (steps from the last message) and ``message``.

    ``links`` has ``tree``, ``message`` (once in a tree), ``parent`` and ``score`` (null counts 0).  A message
    whose parent is null or unknown is a root.  Of equal sums the branch with the smallest last message wins.
    Messages below a circle of replies have no root and are left out, as are rows whose tree is null.
    """
    links = links.select("tree", "message", "parent", F.coalesce("score", F.lit(0)).alias("score"))
    tables, endless = _ancestors(links)
    replied = [table.select("tree", F.col("ancestor").alias("message")) for table in tables[:1]]
    last = links
    for table in (*replied, endless.select("tree", "message")):
        last = last.join(broadcast_if_small(table.distinct()), ["tree", "message"], "left_anti")
    found = last.select("tree", F.col("message").alias("branch"), F.lit(0).cast("long").alias("above"), "message")
    # Each union would double the partitions.
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for k, table in enumerate(tables):
        found = saved(found.coalesce(partitions))
        higher = found.join(broadcast_if_small(table), ["tree", "message"])
        found = found.union(higher.select("tree", "branch", F.col("above") + (1 << k), F.col("ancestor").alias("message")))
    found = saved(found)
    total = (found.join(broadcast_if_small(links.select("tree", "message", "score")), ["tree", "message"])
             .groupBy("tree", "branch").agg(F.sum("score").alias("total")))
    order = Window.partitionBy("tree").orderBy(F.desc("total"), "branch")
    chosen = total.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= branches)
    return found.join(broadcast_if_small(saved(chosen.select("tree", "branch", "rank"))), ["tree", "branch"])


def format_branches(messages: DataFrame, chosen: DataFrame) -> DataFrame:
    """One conversation per chosen branch: ``tree``, ``branch``, ``rank`` and its ``segments``.

    ``messages`` has ``tree``, ``message``, ``role`` and ``text``; a null role or text is empty.  A
    conversation must fit in one row.
    """
    turn = F.struct((-F.col("above")).alias("place"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = (messages.select("tree", "message", "role", "text").join(broadcast_if_small(chosen), ["tree", "message"])
             .groupBy("tree", "branch", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(SEPARATOR)), F.lit(False)),
        segment(escape(t["text"]), t["role"] == LEARNED_ROLE),
        segment(F.lit(END), F.lit(False)))))
    return turns.select("tree", "branch", "rank", segments.alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a training text, as they were before formatting."""
    parts = F.split(text, r"\Q" + TURN + r"\E")
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.struct(
        unescape(F.substring_index(part, SEPARATOR, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, SEPARATOR, -1), END, 1)).alias("text")))


def learned_text(segments: Column | str) -> Column:
    """All text that a model learns to write, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chains(rows: DataFrame, tree: str = "conv_id", turn: str = "turn") -> tuple[DataFrame, DataFrame]:
    """``messages`` and ``links`` of plain conversations: every row replies to the one before it.

    Rows go by turn (null first), then role and text.  The conversation's number is ``tree.id``; within a
    struct it may be null.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    messages = (rows.select(F.struct(F.col(tree).alias("id")).alias("tree"), F.col(turn).alias("turn"), "role", "text")
                .withColumn("message", F.row_number().over(order).cast("long")).drop("turn"))
    # The numbers alone make up the links, so no text needs to be sorted for them.
    counts = rows.groupBy(F.struct(F.col(tree).alias("id")).alias("tree")).agg(F.count("*").alias("n"))
    links = counts.select("tree", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("message"))
    return messages, links.withColumn("parent", F.nullif(F.col("message") - 1, F.lit(0))).withColumn("score", F.lit(0))
