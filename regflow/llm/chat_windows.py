"""Formatting conversations into training texts of limited size, in DataFrame functions only.

A conversation is cut at turns into windows. The running sum of turn sizes decides which turns are
new in which window; each window also repeats the conversation's leading system turn and the last
turns before its own, as many as the history allowance holds, whichever windows they were new in. Only assistant turns that are new in a
window are targets: repeated ones stay readable but outside the loss mask, so each target is learned
once. A turn of more than half a window has one of its own; no turn is cut or dropped.

A turn is written ``<|role|>``, new line, text, ``<|end|>``, new line. ``&``, ``<`` and ``[`` within
texts and roles (and ``>`` within roles) are escaped, so no control string of this template or
another can appear inside a text, and reading back restores every character.

Sizes are an estimate of tokens: the UTF-8 bytes of the escaped text over four, and four for the
template. Rows with the same conv_id are one conversation, in order of turn, then role and text;
null turns come first, null roles and texts are empty. Repeated rows are repeated turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET_TOKENS = 1024
HISTORY_TOKENS = 256
BLOCK_TURNS = 1000
END = "<|end|>\n"
TARGET_ROLE = "assistant"
EARLIER = "array<struct<position:int,begin:bigint,role:string,text:string>>"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))


def escape(text: Column) -> Column:
    for plain, safe in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(_ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def _opening(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.replace(escape(role), F.lit(">"), F.lit("&gt;")), F.lit("|>\n"))


def _with_conversation(rows: DataFrame, history: int) -> DataFrame:
    """Add what a turn's block must know of its conversation: turns_before, tokens_before, system and earlier.

    ``earlier`` holds the last turns before the block, as many as the history allowance holds. Where
    they begin is counted in tokens of the conversation.
    """
    leading = F.when((F.col("position") == 1) & (F.col("role") == "system"), F.struct("role", "text", "tokens"))
    closing = F.when(F.col("begin") >= F.col("size") - history, F.struct("position", "begin", "role", "text"))
    blocks = rows.groupBy("block").agg(
        F.max("position").alias("turns"),
        F.max("size").alias("size"),
        F.max(leading).alias("system"),
        F.sort_array(F.collect_list(closing)).alias("closing"),
    )
    talk = Window.partitionBy("block.conv_id").orderBy("block.number")
    before = talk.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("turns_before"),
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("size").over(talk).alias("until"),
        F.first("system").over(talk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("system"),
        "closing",
    )
    leads = (F.col("turns_before") == 0) & F.col("system").isNotNull()
    closing = F.transform(
        F.filter("closing", lambda t: ~(leads & (t["position"] == 1))),
        lambda t: t.withField("begin", F.col("tokens_before") + t["begin"]),
    )
    ends = Window.partitionBy("block.conv_id").orderBy("until")
    # Short blocks leave room for turns of the blocks before them.
    recent = F.flatten(F.collect_list("closing").over(ends.rangeBetween(-history, 0)))
    blocks = blocks.withColumn("closing", closing).withColumn("recent", recent)
    blocks = blocks.withColumn("recent", F.filter("recent", lambda t: t["begin"] >= F.col("until") - history))
    earlier = F.coalesce(F.lag("recent").over(ends), F.array().cast(EARLIER))
    return rows.join(blocks.select("block", "turns_before", "tokens_before", "system", earlier.alias("earlier")), "block")


def format_conversations(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window: conv_id, window, text, loss (spans of code points), repeated.

    ``turns`` has conv_id, turn, role and text. ``window`` is the position of its first new turn and
    ``repeated`` the number of turns before that one, which earlier windows hold as new. The new
    turns of a window fill the room that the budget leaves beside the history and the system turn,
    or half the budget where a long system turn leaves less.

    Windows end where a block of turn numbers ends, so a very long conversation is spread over many
    tasks; its turns are shuffled once.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.struct("conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("number")).alias("block"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    rows = rows.withColumn("tokens", (F.ceil(F.octet_length(escape(F.col("text"))) / 4) + 4).cast("long"))
    order, block = Window.partitionBy("block").orderBy("turn", "role", "text"), Window.partitionBy("block")
    rows = (
        rows.withColumn("position", F.row_number().over(order))
        .withColumn("end", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("begin", F.col("end") - F.col("tokens"))
        .withColumn("size", F.sum("tokens").over(block))
        .withColumn("longest", F.max("tokens").over(block))
    )
    rows = _with_conversation(rows, history)
    room = F.greatest(budget - history - F.coalesce("system.tokens", F.lit(0)), F.lit(max(2, budget // 2)))
    half = F.floor(room / 2)
    # Turns that start in the same stretch fit the room together, as the last of them is at most as
    # long as what the stretch leaves free. A turn of more than half the room stands alone.
    stretch = F.floor(F.col("begin") / (room - F.least("longest", half)))
    rows = rows.withColumn("stretch", F.when(F.col("tokens") > half, -F.col("position")).otherwise(stretch))
    rows = rows.withColumn("window", F.min("position").over(Window.partitionBy("block", "stretch")))
    # The windows whose first turn begins after a turn and within the allowance of it repeat that turn.
    reach = Window.partitionBy("block").orderBy("begin").rangeBetween(1, max(1, history))
    rows = rows.withColumn("later", F.collect_list(F.when(F.col("position") == F.col("window"), F.col("position"))).over(reach))
    leads = (F.col("turns_before") + F.col("position") == 1) & F.col("system").isNotNull()
    own = F.array(F.struct("window", F.lit(True).alias("new")))
    later = F.transform("later", lambda w: F.struct(w.alias("window"), F.lit(False).alias("new")))
    placed = rows.select("*", F.explode(F.when(leads, own).otherwise(F.concat(own, later))).alias("place"))
    windows = placed.groupBy("block", F.col("place.window").alias("start")).agg(
        F.sort_array(F.collect_list(F.struct("position", "place.new", "role", "text"))).alias("turns"),
        F.min(F.when(F.col("place.new"), F.col("tokens_before") + F.col("begin"))).alias("begin"),
        F.first(F.struct("turns_before", "system", "earlier")).alias("talk"),
    )
    head = F.array(F.struct(F.lit(0).alias("position"), F.lit(False).alias("new"), "talk.system.role", "talk.system.text"))
    window = F.col("talk.turns_before") + F.col("start")
    earlier = F.transform(
        F.filter("talk.earlier", lambda t: t["begin"] >= F.col("begin") - history),
        lambda t: F.struct(t["position"].alias("position"), F.lit(False).alias("new"), t["role"].alias("role"), t["text"].alias("text")),
    )
    whole = F.concat(earlier, "turns")
    whole = F.when((window > 1) & F.col("talk.system").isNotNull(), F.concat(head, whole)).otherwise(whole)

    def write(t: Column) -> Column:
        opening, body = _opening(t["role"]), escape(t["text"])
        return F.struct(
            F.concat(opening, body, F.lit(END)).alias("text"),
            F.length(opening).alias("skip"),
            F.length(body).alias("length"),
            (t["new"] & (t["role"] == TARGET_ROLE)).alias("target"),
        )

    def mark(state: Column, t: Column) -> Column:
        span = F.struct((state["at"] + t["skip"]).alias("start"), t["length"].alias("length"))
        return F.struct(
            (state["at"] + F.length(t["text"])).alias("at"),
            F.when(t["target"], F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    return (
        windows.select("block.conv_id", window.alias("window"), whole.alias("turns"))
        .select("conv_id", "window", F.transform("turns", write).alias("written"), F.size(F.filter("turns", lambda t: ~t["new"])).alias("repeated"))
        .select(
            "conv_id",
            "window",
            F.array_join(F.transform("written", lambda t: t["text"]), "").alias("text"),
            F.aggregate("written", start, mark)["loss"].alias("loss"),
            "repeated",
        )
    )


def read_turns(text: Column, repeated: Column) -> Column:
    """The new turns of a window, read back from its text: an array of role and text."""
    pieces = F.split(text, r"<\|end\|>\n")
    new = F.slice(pieces, repeated + 1, F.size(pieces) - 1 - repeated)

    def parse(piece: Column) -> Column:
        cut = F.instr(piece, "|>\n")
        role = F.replace(piece.substr(F.lit(3), cut - 3), F.lit("&gt;"), F.lit(">"))
        return F.struct(unescape(role).alias("role"), unescape(piece.substr(cut + 3, F.length(piece))).alias("text"))

    return F.transform(new, parse)


def read_targets(text: Column, loss: Column) -> Column:
    """The text under the loss mask of a window, unescaped."""
    return unescape(F.array_join(F.transform(loss, lambda s: text.substr(s["start"] + 1, s["length"])), ""))
