"""Conversations formatted as training windows under a token budget.

Prefix sums of the turns' token counts choose the windows: a window owns the
turns that begin in its stretch of the conversation, so it always holds whole
turns. A turn longer than a quarter of the budget gets a window of its own, which
the answer to it joins where both fit. Each window opens with the conversation's
system turn and repeats as much of the turns before it as it has room for, up to
a limit. Only assistant texts that a window owns are targets, so every target
counts once over all windows.

A turn is written `<|turn|>role<|text|>text<|end|>`. Inside roles and texts a
backslash goes before backslashes and after the first character of any control
string, which `unescaped` reverses, so no text can end its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024
# Tokens of earlier turns that a window repeats, at most.
HISTORY = 256
# Tokens of the three marks around a turn's role and text, five each.
MARKS = 15

# Control strings of this and other common chat templates; a text may not spell them.
CONTROLS = r"<(?=\||/?s>|<SYS>>|</SYS>>)|\[(?=/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROLS, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def token_count(text: Column) -> Column:
    """An upper estimate of a text's tokens under byte-level vocabularies.

    Three Latin letters count as a token, as does every other byte except a
    space before a word. No byte makes more than one token, so the count also
    holds for scripts that such vocabularies know little of. Only random letters
    can make more tokens than counted.
    """
    rest = F.octet_length(F.regexp_replace(text, " ?[A-Za-z]++", ""))
    return (F.regexp_count(text, F.lit("[A-Za-z]{1,3}+")) + rest).cast("long")


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: conv_id, window_no, formatted, tokens, turns.

    `conversations` has conv_id, turn, role and text, one row per turn, ordered by
    turn (NULL last), then role and text; repeated rows are repeated turns, NULL
    roles and texts are empty, and rows with a NULL conv_id form one
    conversation. `turns` lists, in order, what `formatted` holds: turn_no,
    begin and length of role and text (characters from 1), `repeated`, and
    `target`, the loss mask. A window exceeds `budget` only if a single turn with
    the system turn does; the answer to such a turn stays beside it. An empty
    table gives no windows.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = conversations.select("conv_id", "turn", escaped(role).alias("role"), escaped(text).alias("text"))
    turns = turns.withColumn("tokens", token_count(F.col("role")) + token_count(F.col("text")) + MARKS)
    conv = Window.partitionBy("conv_id")
    ordered = conv.orderBy(F.asc_nulls_last("turn"), "role", "text")
    turns = turns.withColumn("turn_no", F.row_number().over(ordered).cast("long"))
    in_order = conv.orderBy("turn_no")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    system = (F.col("turn_no") == 1) & (F.col("role") == "system")
    turns = turns.withColumn("system", system).withColumn("own_tokens", F.when(system, 0).otherwise(F.col("tokens")))
    turns = turns.withColumns(
        {
            "begins": F.sum("own_tokens").over(so_far) - F.col("own_tokens"),
            "room": F.greatest(budget - F.first(F.when(system, F.col("tokens")).otherwise(0)).over(so_far), F.lit(1)),
            "asked": F.when(F.lag("role").over(in_order) != "assistant", F.lag("own_tokens").over(in_order)),
            "after_system": F.coalesce(F.lag("system").over(in_order), F.lit(False)),
        }
    )
    # Turns up to `share` go together in stretches; a window has room for a stretch, its last turn and the history.
    turns = turns.withColumn("share", F.least(F.lit(history), F.floor(F.col("room") / 4)))
    long_question = F.col("asked") > F.col("share")
    fits = (F.col("asked") + F.col("tokens") <= F.col("room")) | (F.col("asked") > F.col("room"))
    turns = turns.withColumn("joins", F.coalesce((F.col("role") == "assistant") & long_question & fits, F.lit(False)))
    turns = turns.withColumn("apart", F.col("joins") | (F.col("own_tokens") > F.col("share")))
    after_apart = F.coalesce(F.lag("apart").over(in_order), F.lit(False))
    turns = turns.withColumn("opens", ~F.col("joins") & ~F.col("after_system") & (F.col("apart") | after_apart))
    since = F.col("begins") - F.coalesce(F.max(F.when(F.col("opens"), F.col("begins"))).over(so_far), F.lit(0))
    stretch = F.greatest(F.col("room") - 2 * F.col("share"), F.lit(1))
    turns = turns.withColumn("part", F.when(F.col("apart"), 0).otherwise(F.floor(since / stretch)))
    next_part = F.coalesce(F.col("part") != F.lag("part").over(in_order), F.lit(False)) & ~F.col("joins") & ~F.col("after_system")
    turns = turns.withColumn("own", F.sum((F.col("opens") | next_part).cast("long")).over(so_far))
    # A short turn may be repeated by every window that begins within `history` tokens of it.
    reach = F.max("own").over(conv.orderBy("begins").rangeBetween(0, history))
    last = F.when(F.col("system") | (F.col("own_tokens") > F.col("share")), F.col("own")).otherwise(reach)
    placed = turns.withColumn("last", last).withColumn("window_no", F.explode(F.sequence("own", "last")))
    placed = placed.withColumn("repeated", F.col("window_no") > F.col("own"))

    piece = F.concat(F.lit("<|turn|>"), "role", F.lit("<|text|>"), "text", F.lit("<|end|>"))
    entry_fields = [
        "turn_no",
        F.char_length("role").alias("role_length"),
        F.char_length("text").alias("text_length"),
        "repeated",
        (~F.col("repeated") & (F.col("role") == "assistant")).alias("target"),
        "tokens",
        piece.alias("piece"),
    ]
    owned = lambda c: F.when(~F.col("repeated"), F.col(c))
    windows = placed.groupBy("conv_id", "window_no").agg(
        F.array_sort(F.collect_list(F.struct(*entry_fields, "begins"))).alias("entries"),
        F.min(owned("begins")).alias("start"),
        F.sum(owned("own_tokens")).alias("filled"),
        F.first("room").alias("room"),
        F.first("share").alias("share"),
    )
    left = F.when(F.col("filled") > F.col("room"), F.col("share")).otherwise(F.least(F.col("share"), F.col("room") - F.col("filled")))
    kept = F.filter("entries", lambda e: ~e["repeated"] | (F.col("start") - e["begins"] <= left))
    windows = windows.select("conv_id", "window_no", F.transform(kept, lambda e: e.dropFields("begins")).alias("entries"))
    first = turns.where("system").select(F.col("conv_id").alias("_conv"), entry_of_system(piece).alias("_system"))
    windows = windows.join(first, windows.conv_id.eqNullSafe(first._conv), "left")
    entries = F.when(
        F.col("_system").isNotNull() & (F.col("entries")[0]["turn_no"] != 1), F.concat(F.array("_system"), "entries")
    ).otherwise(F.col("entries"))
    windows = windows.select("conv_id", "window_no", entries.alias("entries"))
    # Marks before the role, between role and text, and after the text: 8, 8 and 7 characters.
    ends = F.aggregate(
        "entries",
        F.struct(F.lit(1).alias("at"), F.array().cast("array<int>").alias("begins")),
        lambda a, e: F.struct((a["at"] + 23 + e["role_length"] + e["text_length"]).alias("at"), F.array_append(a["begins"], a["at"]).alias("begins")),
    )["begins"]
    spans = F.zip_with(
        "entries",
        ends,
        lambda e, at: F.struct(
            e["turn_no"].alias("turn_no"),
            (at + 8).alias("role_begin"),
            e["role_length"].alias("role_length"),
            (at + 16 + e["role_length"]).alias("text_begin"),
            e["text_length"].alias("text_length"),
            e["repeated"].alias("repeated"),
            e["target"].alias("target"),
        ),
    )
    return windows.select(
        "conv_id",
        "window_no",
        F.array_join(F.transform("entries", lambda e: e["piece"]), "").alias("formatted"),
        F.aggregate("entries", F.lit(0).cast("long"), lambda a, e: a + e["tokens"]).alias("tokens"),
        spans.alias("turns"),
    )


def entry_of_system(piece: Column) -> Column:
    """The system turn as later windows repeat it: never a target."""
    return F.struct(
        "turn_no",
        F.char_length("role").alias("role_length"),
        F.char_length("text").alias("text_length"),
        F.lit(True).alias("repeated"),
        F.lit(False).alias("target"),
        "tokens",
        piece.alias("piece"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: turns, targets and lengths, read back from the formatted text.

    turns_sha256 covers role, newline, text, newline for each turn; loss_sha256
    covers all target texts joined.
    """
    read = F.transform(
        F.filter("turns", lambda t: ~t["repeated"]),
        lambda t: F.struct(
            t["turn_no"].alias("turn_no"),
            unescaped(F.substring("formatted", t["role_begin"], t["role_length"])).alias("role"),
            unescaped(F.substring("formatted", t["text_begin"], t["text_length"])).alias("text"),
            t["target"].alias("target"),
        ),
    )
    turns = windows.select("conv_id", F.char_length("formatted").alias("chars"), read.alias("turns"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.flatten(F.collect_list("turns"))).alias("turns"), F.sum("chars").alias("chars"), F.count("*").alias("windows"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["target"]), lambda t: t["text"]), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
        F.col("windows").alias("n_windows"),
    )
