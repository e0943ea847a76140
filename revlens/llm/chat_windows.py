"""Training windows over chats, with a token budget and a loss mask.

A conversation is cut into windows of whole turns. Running totals of turn tokens place the
cuts, so no turn depends on where an earlier window ended: a new window starts whenever the
total crosses a multiple of half the free budget, and around turns longer than that. Each window
repeats the system turn that opens the conversation and as much of the preceding turns as
the history allowance permits; repeated turns are masked, so every assistant text is a
training target exactly once.

Formatted text marks turns as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``. Control strings inside texts are escaped reversibly. Everything is built
from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Control strings of common chat templates, without their first character.
_CONTROL = r"(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\])"


def escape(text: Column) -> Column:
    r"""Break every control string by a backslash after its first character."""
    return F.regexp_replace(text, rf"([<\[])(\\*+){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){_CONTROL}", "$1$2")


def token_count(text: Column) -> Column:
    """Tokens as words cut to pieces of at most eight letters or digits, and single signs."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,8}|[^\s\p{L}\p{N}]"))


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """(conv_id, window, formatted, targets, n_repeated, n_tokens), one row per window.

    ``turns`` has conv_id, turn, role and text; rows are ordered by turn (null last), then
    role and text. A null text or role is empty, all rows with a null conv_id form one
    conversation, and repeated rows are turns of their own. ``targets`` holds the (start,
    length) of the assistant texts to learn in ``formatted``, from 0 in code points; the
    first ``n_repeated`` turns of a window repeat earlier ones. A window exceeds ``budget``
    tokens only where a single turn with its system turn does; turns stay whole.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), (token_count(text) + 4).cast("long").alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Half of what the repeated system turn leaves of the budget.
    taken = F.when(F.col("opening.role") == "system", F.col("opening.tokens")).otherwise(F.lit(0))
    half = F.greatest(F.floor((F.lit(budget) - taken) / 2), F.lit(1))
    rows = (rows.withColumns({"at": F.row_number().over(order), "before": F.sum("tokens").over(so_far) - F.col("tokens"),
                              "last": F.lag("tokens").over(order),
                              "opening": F.first(F.struct("role", "text", "tokens")).over(so_far)})
            .withColumn("half", half)
            .withColumn("starts", F.col("last").isNull() | (F.greatest("tokens", "last") > F.col("half"))
                        | (F.floor(F.col("before") / F.col("half")) != F.floor((F.col("before") - F.col("last")) / F.col("half"))))
            .withColumn("window", F.sum(F.col("starts").cast("int")).over(so_far)))
    # Where the next window opens: the nearest start after a turn, found by walking backwards.
    onward = Window.partitionBy("conv_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    distance = F.last(F.when(F.col("starts"), F.col("before")), ignorenulls=True).over(onward) - F.col("before")
    is_system = (F.col("at") == 1) & (F.col("role") == "system")
    reused = (F.col("distance") <= history) & ~is_system
    rows = (rows.withColumn("distance", distance)
            .withColumn("ahead", F.explode(F.when(reused, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
            .withColumn("window", F.col("window") + F.col("ahead")))
    # From here on a conversation is spread over its windows.
    rows = rows.repartition("conv_id", "window")
    whole = Window.partitionBy("conv_id", "window")
    system = F.when((F.col("opening.role") == "system") & (F.col("window") > 1), F.col("opening"))
    room = F.lit(budget) - F.sum(F.when(F.col("ahead") == 0, F.col("tokens"))).over(whole) - F.coalesce(system["tokens"], F.lit(0))
    rows = rows.withColumn("system", system).withColumn("room", room).where((F.col("ahead") == 0) | (F.col("distance") <= F.col("room")))

    def lead(role: Column) -> Column:
        return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))

    learn = (F.col("ahead") == 0) & (F.col("role") == "assistant")
    turn = F.struct("at", F.concat(lead(F.col("role")), escape(F.col("text")), F.lit(END)).alias("part"),
                    F.length(lead(F.col("role"))).alias("lead"), learn.alias("learn"))
    packed = rows.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.first("system").alias("system"),
        F.sum("ahead").alias("n_history"), F.sum("tokens").alias("tokens"))
    repeated = F.when(F.col("system").isNotNull(),
                      F.concat(lead(F.col("system.role")), escape(F.col("system.text")), F.lit(END))).otherwise(F.lit(""))
    packed = packed.withColumn("repeated", repeated)
    spans = F.array().cast("array<struct<start:int,length:int>>")

    def walk(state: Column, turn: Column) -> Column:
        size = F.length(turn["part"])
        target = F.struct((state["at"] + turn["lead"]).alias("start"), (size - turn["lead"] - F.lit(len(END))).alias("length"))
        return F.struct((state["at"] + size).alias("at"),
                        F.when(turn["learn"], F.concat(state["targets"], F.array(target))).otherwise(state["targets"]).alias("targets"))

    start = F.struct(F.length("repeated").alias("at"), spans.alias("targets"))
    return packed.select(
        "conv_id", "window", F.concat("repeated", F.array_join(F.col("turns.part"), "")).alias("formatted"),
        F.aggregate("turns", start, walk, lambda state: state["targets"]).alias("targets"),
        (F.col("n_history") + F.col("system").isNotNull().cast("int")).alias("n_repeated"),
        (F.col("tokens") + F.coalesce("system.tokens", F.lit(0))).alias("n_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(part, F.locate("\n", part) + 1)).alias("text")))


def read_targets(formatted: Column, targets: Column) -> Column:
    """The texts under the loss mask, unescaped and in order."""
    return F.transform(targets, lambda t: unescape(F.substr(formatted, t["start"] + 1, t["length"])))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their formatted text.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): the first
    digest covers role, line feed, text, line feed of every turn once, the second all text
    under the loss mask. A digest reads its conversation in order, so the texts of one
    conversation meet in one row here; the windows themselves never do.
    """
    turns = read_turns(F.col("formatted"))
    new = F.slice(turns, F.col("n_repeated") + 1, F.greatest(F.size(turns) - F.col("n_repeated"), F.lit(0)))
    read = windows.select("conv_id", "window", new.alias("turns"), F.length("formatted").alias("chars"),
                          F.array_join(read_targets(F.col("formatted"), F.col("targets")), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    grouped = (read.select("conv_id", F.size("turns").cast("long").alias("n"), "chars",
                           F.struct("window", said.alias("said"), "loss").alias("w"))
               .groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                       F.array_sort(F.collect_list("w")).alias("w")))
    said, loss = F.array_join("w.said", ""), F.array_join("w.loss", "")
    return grouped.select("conv_id", "n_turns", F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                          F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
                          F.col("formatted_chars").cast("long").alias("formatted_chars"))
