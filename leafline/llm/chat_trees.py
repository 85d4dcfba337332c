"""Turn trees of chat messages into training conversations.

Messages point to the message they answer.  Self-joins over doubling distances
find the path from each leaf to its root; branches are ranked by the sum of
their messages' scores, and each chosen path becomes one marked-up text with
the character ranges on which a model is trained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.llm.common import saved, text_or_empty

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Control strings of this and other chat formats; their first character is escaped inside texts.
_ANGLE = r"<(?=\||/?s>|</?SYS>>)"
_SQUARE = r"\[(?=/?INST\])"
_AMPERSAND = r"&(?=amp;|lt;|#91;|#10;)"


def escape(text: Column) -> Column:
    """Make control strings inert; ``unescape`` gives back the very text."""
    text = F.regexp_replace(text, _AMPERSAND, "&amp;")
    return F.regexp_replace(F.regexp_replace(text, _ANGLE, "&lt;"), _SQUARE, "&#91;")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    for mark, char in (("&lt;", "<"), ("&#91;", "["), ("&#10;", "\n"), ("&amp;", "&")):
        text = F.replace(text, F.lit(mark), F.lit(char))
    return text


def _keyed(rows: DataFrame) -> DataFrame:
    """Wrap the tree id, so that joins match messages without one as well."""
    return rows.withColumn("tree", F.struct(F.col("tree").alias("id")))


def best_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """The ``paths`` best root-to-leaf paths of every tree, one row per message on them.

    ``messages`` has tree, node, parent (null for a root) and score.  Returns
    tree, branch (1 is best), node and place (0 is the root).  A message whose
    parent is missing is a root; messages in a circle are on no path.  Equal
    scores rank by node.  Messages with a null tree form one tree.  A path of n
    messages takes about log2(n) joins.
    """
    messages = _keyed(messages)
    known = messages.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    step = saved(messages.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"), F.lit(1).cast("long").alias("size"),
    ))
    limit, steps = step.count(), [step]
    while 2 ** len(steps) <= 2 * limit and step.filter(F.col("up").isNotNull()).limit(1).count():
        above = step.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("size").alias("rest"))
        # Messages whose root is found wait; a long conversation costs the others no join.
        step = saved(step.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"), (F.col("size") + F.col("rest")).alias("size"),
        ).unionByName(step.filter(F.col("up").isNull())))
        steps.append(step)
    answered = messages.select("tree", F.col("parent").alias("node")).filter("node is not null").distinct()
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "node")
    chosen = (
        step.filter(F.col("up").isNull()).join(answered, ["tree", "node"], "left_anti")
        .withColumn("branch", F.row_number().over(order)).filter(F.col("branch") <= paths)
        .select("tree", "branch", "node", (F.col("size") - 1).alias("place"))
    )
    for k in range(len(steps) - 2, -1, -1):
        jump = steps[k].filter(F.col("up").isNotNull()).select("tree", "node", "up")
        chosen = saved(chosen)  # used twice in each step, so its plan would double
        chosen = chosen.unionByName(chosen.join(jump, ["tree", "node"]).select(
            "tree", "branch", F.col("up").alias("node"), (F.col("place") - 2**k).alias("place")))
    return chosen.withColumn("tree", F.col("tree.id"))


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """One conversation per path: tree, branch, formatted, and ``trained`` ranges.

    ``messages`` has tree, node, role and text; null roles and texts are empty.
    ``trained`` holds start and length, in code points of ``formatted``, of each
    assistant text.
    """
    turn = F.struct(
        "place", F.replace(escape(text_or_empty("role")), F.lit("\n"), F.lit("&#10;")).alias("role"), escape(text_or_empty("text")).alias("text"))
    turns = _keyed(paths).join(_keyed(messages.select("tree", "node", "role", "text")), ["tree", "node"]).groupBy("tree", "branch").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))

    def add(done: Column, t: Column) -> Column:
        start = done["at"] + len(OPEN) + F.length(t["role"]) + 1
        span = F.struct(start.alias("start"), F.length(t["text"]).alias("length"))
        return F.struct(
            (start + F.length(t["text"]) + len(CLOSE) + 1).alias("at"),
            F.when(t["role"] == "assistant", F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    return turns.select(
        F.col("tree.id").alias("tree"), "branch",
        F.array_join(F.transform("turns", lambda t: F.concat(F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(CLOSE + "\n"))), "").alias("formatted"),
        F.aggregate("turns", nothing, add, lambda done: done["spans"]).alias("trained"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped."""
    pattern = F.lit(r"(?s)<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n")
    return F.zip_with(
        F.regexp_extract_all(formatted, pattern, F.lit(1)), F.regexp_extract_all(formatted, pattern, F.lit(2)),
        lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))


def as_trees(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each turn answers the one before.

    Rows with the same turn are ordered by role and text, and all stay.  Rows
    without a conv_id form one conversation.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    return conversations.select(F.col("conv_id").alias("tree"), "turn", "role", "text").withColumn(
        "node", F.row_number().over(order)).select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read the result back, and report counts and digests of it."""
    messages = saved(as_trees(conversations))
    formatted = format_paths(best_paths(messages.drop("role", "text")), messages)
    read = formatted.select(
        F.col("tree").alias("conv_id"), F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"),
        F.transform("trained", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))).alias("learned"))
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
