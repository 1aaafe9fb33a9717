"""Conversations as training texts: windows of whole turns within a token budget.

Running sums of the turns' tokens cut a conversation into spans of whole turns,
each as long as the budget allows.
Each span becomes one window: the system turn, as much of the preceding span as
the history allowance holds, and the span itself. Only assistant texts of the
span count for the loss, so a turn that is repeated as history is not learned
twice.

A turn is written as ``<turn ROLE>TEXT</turn>``. Inside roles and texts ``&``,
``<`` and ``>`` are written as ``&amp;``, ``&lt;`` and ``&gt;``, so no text can
open or close a turn, and every text can be read back.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: In the order in which they are written; read back in reverse.
ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")]
CLOSE = "</turn>"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


#: A conversation is cut into spans by stretches of so many windows, so that the sums of a stretch fit into one row.
STRETCH = 64


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text in a byte-level vocabulary, and eight for the marks around a turn.

    Words of Latin letters cost more the longer they are; any other byte but a
    blank counts as a token. Prose stays a few percent below the estimate.
    """
    words, others = F.regexp_count(text, F.lit("[A-Za-z]+")), F.regexp_replace(text, "[A-Za-z ]+", "")
    letters = F.length(F.regexp_replace(text, "[^A-Za-z]+", ""))
    return F.ceil(words * 0.7 + letters * 0.35 + F.octet_length(others)) + 8


def greedy_spans(turns: Column, room: Column) -> Column:
    """Cut turns, structs of (i, before, n) in order, into the fewest spans of at most ``room`` tokens.

    Returns structs of (first, end, n): the first turn's ``i``, the running sum
    at the span's end and its tokens. A longer turn is a span of its own.
    """
    span = lambda first, end, n: F.struct(first.alias("first"), end.alias("end"), n.alias("n"))
    kind = "struct<done:array<struct<first:int,end:bigint,n:bigint>>,last:struct<first:int,end:bigint,n:bigint>>"

    def step(state: Column, x: Column) -> Column:
        last, end = state["last"], x["before"] + x["n"]
        fits = last["n"] + x["n"] <= room
        longer = F.struct(state["done"].alias("done"), span(last["first"], end, last["n"] + x["n"]).alias("last"))
        done = F.when(last.isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(last)))
        return F.when(fits, longer.cast(kind)).otherwise(F.struct(done.alias("done"), span(x["i"], end, x["n"]).alias("last")).cast(kind))

    none = F.struct(F.array().alias("done"), F.lit(None).alias("last")).cast(kind)
    return F.aggregate(turns, none, step, lambda state: F.concat(state["done"], F.array(state["last"])))


def format_chats(
    conversations: DataFrame, budget: int = 2048, history: int = 512, system_role: str = "system", learned_role: str = "assistant",
    tokens: Callable[[Column], Column] = estimated_tokens, keys: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text"),
) -> DataFrame:
    """Format every conversation as one or more windows.

    Rows are turns in order of ``turn``; equal ones follow role and text, and
    repeated rows are turns of their own. A null role or text is empty. Returns
    (conv_id, window, text, n_tokens, n_repeated, loss_spans): ``n_repeated``
    is the number of leading turns that earlier windows hold as well, and
    ``loss_spans`` are the (start, length) of the learned texts, in characters.

    ``tokens`` estimates a text's tokens. A window exceeds ``budget`` only where
    the system turn leaves too little room or a single turn is longer; turns
    are never cut.
    """
    conv, turn, role, text = keys
    rows = conversations.select(
        F.col(conv).alias("c"), F.col(turn).alias("t"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    ).withColumn("n", tokens(F.col("text")).cast("long"))
    order = Window.partitionBy("c").orderBy("t", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.withColumn("i", F.row_number().over(order)).withColumn("system", (F.col("i") == 1) & (F.col("role") == system_role))
    counted = numbered.withColumn("fixed", F.sum(F.when(F.col("system"), F.col("n")).otherwise(0)).over(so_far)).withColumn(
        "before", F.sum("n").over(so_far) - F.col("n") - F.col("fixed")
    )
    room = F.greatest(F.lit(1), budget - history - F.col("fixed")).cast("long")
    stretch = F.when(F.col("system"), 0).otherwise(F.floor(F.col("before") / (STRETCH * room)))
    placed = counted.withColumn("stretch", stretch.cast("long"))
    # One row per stretch, with numbers only; every turn then finds its span in it.
    spans = (
        placed.where(~F.col("system")).groupBy("c", "stretch")
        .agg(F.sort_array(F.collect_list(F.struct("i", "before", "n"))).alias("turns"), F.first("fixed").alias("fixed"))
        .select("c", "stretch", F.explode(F.array(greedy_spans(F.col("turns"), room))).alias("spans"))
    )
    stretches = Window.partitionBy("c").orderBy("stretch")
    spans = spans.select(
        F.col("c").alias("of"), F.col("stretch").alias("at"), "spans",
        (F.sum(F.size("spans")).over(stretches.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.size("spans")).alias("earlier"),
        (F.sum(F.size("spans")).over(Window.partitionBy("c")) - 1).alias("last"),
        F.lead(F.col("spans")[0]["n"]).over(stretches).alias("next_n"),
    )
    found = placed.join(spans, F.col("c").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at")), "left").withColumn(
        "place", F.size(F.filter("spans", lambda span: span["first"] <= F.col("i")))
    )
    ended = found.select(
        "c", "i", "role", "text", "n", "system", "fixed", "before", F.coalesce("last", F.lit(0)).cast("int").alias("last"),
        F.when(F.col("system"), 0).otherwise(F.col("earlier") + F.col("place") - 1).cast("int").alias("w"),
        F.get("spans", F.col("place") - 1)["end"].alias("end"),
        F.coalesce(F.get("spans", F.col("place"))["n"], "next_n").alias("next_n"),
    )
    # A long turn leaves less room for history.
    allowed = F.least(F.lit(history), budget - F.col("fixed") - F.col("next_n"))
    again = (F.col("w") < F.col("last")) & (F.col("end") - F.col("before") <= allowed)
    windows = (
        F.when(F.col("system"), F.sequence(F.lit(0), F.col("last")))
        .when(again, F.array(F.col("w"), F.col("w") + 1))
        .otherwise(F.array(F.col("w")))
    )
    written = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))
    copies = ended.select("*", F.explode(windows.cast("array<int>")).alias("window")).select(
        "c", "window", "n",
        F.struct(
            "i", (F.col("window") != F.col("w")).alias("repeated"), (F.col("role") == learned_role).alias("learned"),
            written.alias("open"), escape(F.col("text")).alias("body"),
        ).alias("turn"),
    )
    grouped = copies.groupBy("c", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.sum("n").alias("n_tokens"))
    whole = lambda x: F.concat(x["open"], x["body"], F.lit(CLOSE))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        span = F.struct((state["at"] + F.length(x["open"])).alias("start"), F.length(x["body"]).alias("length"))
        spans = F.when(x["learned"] & ~x["repeated"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(whole(x))).alias("at"), spans.alias("spans"))

    return grouped.select(
        F.col("c").alias(conv),
        "window",
        F.array_join(F.transform("turns", whole), "").alias("text"),
        "n_tokens",
        F.size(F.filter("turns", lambda x: x["repeated"])).alias("n_repeated"),
        F.aggregate("turns", start, step, lambda state: state["spans"]).alias("loss_spans"),
    )


def read_chats(windows: DataFrame, conv: str = "conv_id") -> DataFrame:
    """Read formatted windows back: (conv_id, window, turns, learned_texts, n_chars), without repeated turns.

    ``turns`` are (role, text) in order, and ``learned_texts`` what the loss spans cover.
    ``n_chars`` is the length of the formatted window.
    """

    def turn(part: Column) -> Column:
        body = F.locate(">", part)
        return F.struct(
            unescape(F.substring(part, 7, body - 7)).alias("role"), unescape(F.substring(part, body + 1, F.length(part))).alias("text")
        )

    parts = F.filter(F.split("text", CLOSE), lambda x: x != "")
    return windows.select(
        conv,
        "window",
        F.transform(F.slice(parts, F.col("n_repeated") + 1, F.size(parts)), turn).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))).alias("learned_texts"),
        F.length("text").alias("n_chars"),
    )


def chat_digests(windows: DataFrame, conv: str = "conv_id") -> DataFrame:
    """One row per conversation that proves what its windows hold.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars): digests of all turns, each as role, line feed, text, line
    feed, and of all learned texts, as read back from the formatted windows.
    """
    read = read_chats(windows, conv)
    line = lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))
    parts = read.select(
        conv,
        F.struct(
            "window", F.size("turns").alias("n"), F.array_join(F.transform("turns", line), "").alias("turns"),
            F.array_join("learned_texts", "").alias("learned"), "n_chars",
        ).alias("part"),
    )
    total = lambda name: F.aggregate("parts", F.lit(0).cast("long"), lambda n, x: n + x[name])
    joined = lambda name: F.array_join(F.transform("parts", lambda x: x[name]), "")
    whole = parts.groupBy(conv).agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        conv, total("n").alias("n_turns"), joined("turns").alias("turns"), joined("learned").alias("learned"),
        total("n_chars").alias("formatted_chars"),
    )
    return whole.select(
        conv, "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
