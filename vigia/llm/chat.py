"""Chat formatting from an event log: fold events into messages, then render."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# A bracket and the rest of a control string, with the escapes already between them.
_REST = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    r"""Puts one more ``\`` after the bracket of ``<|``, ``<s>``, ``</s>``,
    ``[INST]`` and ``[/INST]``, so no text can open or close a turn."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undoes ``escape`` exactly."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    r"""Final messages of each conversation, from its event log.

    ``events``: ``conv_id``, ``seq`` (order within the conversation), ``message``
    (which message it concerns), ``kind``, ``role`` and ``text``.  ``message``
    opens a message, ``delta`` appends streamed text, ``edit`` and
    ``regenerate`` replace what the message says so far; other kinds change
    nothing.  Returns ``conv_id`` and ``turns``, an array of (role, text) in the
    order in which the messages were opened.

    Events may arrive in any order.  Equal ``seq`` are ordered by kind and text,
    NULL ``seq`` first.  NULL role or text is empty; line breaks in a role
    become spaces.  A conversation is folded in one task, because it becomes one
    string.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"),
                     F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"))
    replaces = lambda e: e["kind"].isin("message", "edit", "regenerate")
    said = F.aggregate("log", F.lit(""), lambda acc, e: F.when(replaces(e), e["text"])
                       .when(e["kind"] == "delta", F.concat(acc, e["text"])).otherwise(acc))
    messages = (events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
                .select("conv_id", F.struct(F.col("log")[0]["seq"].alias("seq"), F.col("message").alias("message"),
                                            F.col("log")[0]["role"].alias("role"), said.alias("text")).alias("m")))
    return (messages.groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("m"))
            .select("conv_id", F.transform("m", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("turns")))


def render(conversations: DataFrame) -> DataFrame:
    """Adds ``formatted`` and ``loss_spans``: (start, length) in code points of
    each assistant text inside ``formatted``, the part a model is trained on."""
    head = lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit("\n"))
    turn = lambda t: F.concat(head(t), escape(t["text"]), F.lit(CLOSE + "\n"))
    none = F.array().cast("array<struct<start:int,length:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    step = lambda acc, t: F.struct(
        (acc["at"] + F.length(turn(t))).alias("at"),
        F.when(t["role"] == "assistant", F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + F.length(head(t))).alias("start"), F.length(escape(t["text"])).alias("length")))))
        .otherwise(acc["spans"]).alias("spans"))
    return (conversations.withColumn("formatted", F.array_join(F.transform("turns", turn), ""))
            .withColumn("loss_spans", F.aggregate("turns", start, step)["spans"]))


def parse(formatted: Column) -> Column:
    """(role, text) of each turn, read back from a rendered conversation."""
    turns = F.regexp_extract_all(formatted, F.lit(r"(?s)<\|im_start\|>.*?<\|im_end\|>\n"), F.lit(0))
    body = lambda t: F.substring(t, F.lit(len(OPEN) + 1), F.length(t) - len(OPEN) - len(CLOSE) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(body(t), "\n", 1)).alias("role"),
        unescape(F.substring(body(t), F.locate("\n", body(t)) + 1, F.length(t))).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """Unescaped text under the loss mask, with nothing between the answers."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def digest_formatted(rendered: DataFrame) -> DataFrame:
    """Counts and digests of rendered conversations, all read back from
    ``formatted`` and ``loss_spans``."""
    return (rendered.select("conv_id", "formatted", parse(F.col("formatted")).alias("t"),
                            loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
            .select("conv_id", F.size("t").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("t", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
                           .cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
