"""Chat conversations as training windows of bounded length.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Control strings inside roles and
texts get a backslash after their first character, which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string: this template's marks, and
#: the sentence and instruction marks of other common templates.
_TAILS = r"\||/?s>|/?INST\]"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({_TAILS})", "$1$2$3")


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512, conv_col: str = "conv_id",
                   turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Format each conversation as windows of about ``budget`` tokens.

    A token is counted as four bytes.  Prefix sums of the turns' tokens cut a
    conversation between turns, so no window depends on the one before.  Each later
    window starts with the system turn, if the conversation opens with one, and then
    repeats the last turns before it, up to ``history`` tokens.  Only a turn that alone
    passes the budget makes a longer window.

    Returns the conversation's id, ``window`` (tokens before it), ``text``, ``n_repeated`` (turns
    at its start that an earlier window has trained) and ``loss_spans``: start and length
    in characters of each assistant text that this window trains.  Repeated turns are
    never trained again.  Null roles and texts count as empty; equal turn numbers are
    ordered by role and text; repeated rows are turns of their own.
    """
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    clean = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    rows = clean.withColumn("n", F.row_number().over(in_order)) \
        .withColumn("is_system", (F.col("n") == 1) & (F.col("role") == "system")) \
        .withColumn("head", F.char_length(head)) \
        .withColumn("marked", F.concat(head, escape(F.col("text")), F.lit(END))) \
        .withColumn("tokens", F.when(F.col("is_system"), 0).otherwise(F.ceil(F.octet_length("marked") / 4))) \
        .withColumn("from", F.coalesce(F.sum("tokens").over(before), F.lit(0))) \
        .withColumn("to", F.col("from") + F.col("tokens")) \
        .withColumn("system", F.first(F.when(F.col("is_system"), F.struct("n", "head", "marked"))).over(in_order)) \
        .withColumn("room", F.greatest(
            F.lit(budget - history) - F.coalesce(F.ceil(F.octet_length("system.marked") / 4), F.lit(0)), F.lit(1)))
    # Turns that start in the same stretch of the prefix sums share a window; the last one joins if it fits.
    stretch = Window.partitionBy("conv", "stretch")
    span = Window.partitionBy("conv", "window")
    rows = rows.withColumn("stretch", F.floor(F.col("from") / F.col("room"))) \
        .withColumn("opened", F.min("from").over(stretch)) \
        .withColumn("window", F.when(F.col("to") <= F.greatest(
            F.col("opened") + F.col("room"), (F.col("stretch") + 1) * F.col("room")), F.col("opened"))
            .otherwise(F.col("from"))) \
        .withColumn("next", F.max("to").over(span)) \
        .withColumn("opens", F.col("n") == F.min("n").over(span)) \
        .withColumn("last", F.max("to").over(Window.partitionBy("conv")))

    def entry(window: str, repeated: bool, turn: str = "") -> Column:
        return F.struct(F.col(window).cast("long").alias("window"), F.col(f"{turn}n").alias("n"),
                        F.lit(repeated).alias("repeated"), F.col(f"{turn}head").alias("head"),
                        F.col(f"{turn}marked").alias("marked"),
                        (F.lit(not repeated) & (F.col("role") == "assistant")).alias("trained"))

    again = (F.col("next") < F.col("last")) & ~F.col("is_system") & (F.col("next") - F.col("from") <= history)
    with_system = F.col("opens") & (F.col("window") > 0) & F.col("system").isNotNull()
    entries = rows.select("conv", F.explode(F.array_compact(F.array(
        entry("window", False), F.when(again, entry("next", True)),
        F.when(with_system, entry("window", True, "system."))))).alias("e"))
    windows = entries.groupBy("conv", F.col("e.window").alias("window")).agg(F.array_sort(F.collect_list(
        F.struct("e.n", "e.repeated", "e.head", "e.marked", "e.trained"))).alias("parts"))
    start = lambda i: F.aggregate(F.slice("parts", 1, i), F.lit(0), lambda n, p: n + F.char_length(p.marked))
    spans = F.transform("parts", lambda p, i: F.when(p.trained, F.struct(
        (start(i) + p["head"]).alias("start"),
        (F.char_length(p.marked) - p["head"] - len(END)).alias("length"))))
    return windows.select(
        F.col("conv").alias(conv_col), "window",
        F.array_join(F.transform("parts", lambda p: p.marked), "").alias("text"),
        F.size(F.filter("parts", lambda p: p.repeated)).alias("n_repeated"),
        F.array_compact(spans).alias("loss_spans"))


def read_windows(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Read conversations back from formatted windows.

    Returns per conversation ``turns`` (role and text, each turn once), ``trained`` (the texts
    under the loss spans) and ``formatted_chars``.
    """
    def turn(part: Column) -> Column:
        return F.struct(unescape(F.substring_index(part, TEXT, 1)).alias("role"),
                        unescape(F.substring_index(F.substring_index(part, TEXT, -1), END, 1)).alias("text"))

    new = F.slice(F.split("text", r"<\|turn\|>"), F.col("n_repeated") + 2, F.size(F.split("text", r"<\|turn\|>")))
    read = windows.select(
        F.col(conv_col), "window", F.char_length("text").cast("long").alias("chars"),
        F.transform(new, turn).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s.start + 1, s.length))).alias("trained"))
    parts = read.groupBy(conv_col).agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "trained"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"))
    return parts.select(conv_col, F.flatten("parts.turns").alias("turns"),
                        F.flatten("parts.trained").alias("trained"), "formatted_chars")


def conversation_digests(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Format conversations, read them back, and digest what was read: number and SHA-256
    of the turns, length and SHA-256 of the trained text, and formatted length."""
    read = read_windows(format_windows(turns, conv_col=conv_col), conv_col)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select(
        conv_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
