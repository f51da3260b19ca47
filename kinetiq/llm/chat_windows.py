"""Format conversations for fine-tuning as windows of whole turns within a token budget.

Prefix sums of turn tokens say which turns a window adds. Every window repeats
the system turn and the last turns before it, up to a limit, as context. The
loss mask covers each assistant text once: where it is added, not where it is
repeated. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOKEN_BUDGET = 1024
#: Tokens of earlier turns that a window repeats at most.
HISTORY_TOKENS = 256
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: What follows the bracket of strings that chat templates read as control marks.
_CONTROL_TAILS = r"(\|im_start\|>|\|im_end\|>|/?s>|/?INST\]|</?SYS>>|\|endoftext\|>)"


def escape(text: Column) -> Column:
    """Put a backslash behind the bracket of every control string; one more where there are some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL_TAILS})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The inverse of ``escape`` for every string."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL_TAILS})", "$1$2")


def chat_windows(
    conversations: DataFrame, token_budget: int = TOKEN_BUDGET, history_tokens: int = HISTORY_TOKENS, tokens: Column | None = None
) -> DataFrame:
    """One row per window: ``conv_id, window, repeated, text, loss``.

    ``conversations`` has ``conv_id, turn, role, text``. Turns follow ``turn``,
    ties by role and text; repeated rows are turns of their own, and a null id
    is a conversation too. ``repeated`` says how many turns at the window's start
    are repeats; ``loss`` has the (start, length) of each assistant text that the
    window adds, in characters from 1. ``tokens`` counts a turn's tokens (white-space
    words if not given). A turn that is longer than the budget is never cut; it
    forms a window with its context. Where the system turn leaves less than a
    quarter of the budget for new turns, they get that quarter. Null texts and roles count as empty.
    """
    words = F.regexp_count("text", F.lit(r"\S+"))
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("size", F.greatest(words if tokens is None else tokens, F.lit(1)).cast("long"))
    turns = turns.withColumn("conv", F.xxhash64("conv_id", F.col("conv_id").isNull()))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    system = F.first(F.when(F.col("role") == "system", F.col("size")).otherwise(0)).over(so_far)
    turns = turns.withColumns({"at": F.row_number().over(order), "end": F.sum("size").over(so_far), "system": system})

    # A window adds the turns that end within one stride. A turn that crosses into the stride goes alone.
    stride = F.greatest(F.lit(token_budget - history_tokens) - F.col("system"), F.lit(max(1, token_budget // 4)))
    turns = turns.withColumn("begin", F.col("end") - F.col("size")).withColumn("part", F.floor((F.col("end") - 1) / stride))
    crosses = F.col("begin") < F.col("part") * stride
    turns = turns.withColumn("window", F.col("part") * 2 + F.when(crosses, 0).otherwise(1)).drop("part", "end")

    text = F.concat(F.lit(TURN_START), escape(F.regexp_replace(F.regexp_replace("role", r"\\", r"\\\\"), "\n", r"\\n")), F.lit("\n"))
    turns = turns.withColumns({"head": text, "body": escape(F.col("text"))}).drop("text", "size")

    first = turns.groupBy("conv", "window").agg(F.min("begin").alias("from"), F.min("at").alias("first"))
    first = first.where("first > 1")
    is_system = (F.col("at") == 1) & (F.col("role") == "system")
    columns = ["conv_id", "conv", "at", "role", "head", "body"]
    retained = turns.where(is_system).select(*columns).join(first.select("conv", "window"), "conv")
    # A turn is history of windows that begin up to history_tokens after it: they lie in its own or the next stretch.
    stretch = lambda c: F.floor(F.col(c) / max(1, history_tokens))
    earlier = turns.where(~is_system).select(*columns, "begin", F.explode(F.array(stretch("begin"), stretch("begin") + 1)).alias("stretch"))
    near = first.withColumn("stretch", stretch("from"))
    history = earlier.join(near, ["conv", "stretch"]).where(f"at < first and begin >= from - {history_tokens}")
    repeats = retained.select(*columns, "window").unionByName(history.select(*columns, "window")).withColumn("new", F.lit(False))
    parts = turns.select(*columns, "window").withColumn("new", F.lit(True)).unionByName(repeats)

    of_window = Window.partitionBy("conv", "window").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
    start = F.sum(F.length("piece")).over(of_window) - F.length("body") - len(TURN_END) + 1
    parts = parts.withColumn("start", start.cast("int"))
    loss = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct("start", F.length("body").alias("length")))
    windows = parts.groupBy("conv", "window").agg(
        F.first("conv_id").alias("conv_id"),
        F.count_if(~F.col("new")).cast("int").alias("repeated"),
        F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(loss)).alias("loss"),
    )
    return windows.select("conv_id", "window", "repeated", F.array_join("pieces.piece", "").alias("text"), "loss")


def read_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, from its windows alone: ``conv_id, turns`` (role, text) in order, ``targets`` (texts under the loss mask) and ``formatted_chars``."""
    pieces = F.slice(F.split("text", r"<\|im_end\|>\n"), F.col("repeated") + 1, F.greatest(F.lit(0), F.size(F.split("text", r"<\|im_end\|>\n")) - 1 - F.col("repeated")))

    def turn(piece: Column) -> Column:
        role = unescape(F.substring_index(F.substr(piece, F.lit(len(TURN_START) + 1)), "\n", 1))
        # A backslash pair is a backslash; a single one before n is a line break.
        role = F.array_join(F.transform(F.split(role, r"\\\\"), lambda s: F.regexp_replace(s, r"\\n", "\n")), "\\")
        return F.struct(role.alias("role"), unescape(F.substr(piece, F.instr(piece, "\n") + 1)).alias("text"))

    targets = F.transform("loss", lambda s: unescape(F.substr("text", s.start, s.length)))
    read = windows.select("conv_id", "window", F.transform(pieces, turn).alias("turns"), targets.alias("targets"), F.length("text").cast("long").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "targets"))).alias("w"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.targets").alias("targets"), "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and sum up, per conversation, what the windows give back.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` all text under the loss mask; lengths are in characters.
    """
    read = read_windows(chat_windows(conversations))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    target = F.array_join("targets", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(target).cast("long").alias("loss_chars"),
        F.sha2(target, 256).alias("loss_sha256"),
        "formatted_chars",
    )
