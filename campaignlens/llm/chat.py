"""Formatting conversations for training: typed content parts, turn markers, loss mask.

A message's content is an ordered list of parts (text, image, audio, document).
Each part is visited by the rule of its kind: text is escaped, an attachment
becomes a placeholder, and its reference and the number of tokens that the model
will put in the placeholder's stead are recorded.

Turns are marked ``<|role|>`` ... ``<|end|>``. Inside texts every ``<`` is
followed by ``~``, so no text can hold a marker, whatever it says; removing that
``~`` gives the text back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,reference:string,units:int>"
END = "<|end|>\n"

#: Tokens that an attachment expands to for each of its units: image tiles, seconds of audio, pages.
TOKENS_PER_UNIT = {"image": 576, "audio": 25, "document": 1024}


def escape(text: Column) -> Column:
    """A text that holds no marker."""
    return F.replace(text, F.lit("<"), F.lit("<~"))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.replace(text, F.lit("<~"), F.lit("<"))


def _text_part(part: Column) -> Column:
    return escape(F.coalesce(part["text"], F.lit("")))


def _attachment(kind: str) -> Callable[[Column], Column]:
    return lambda part: F.lit(f"<|{kind}|>")


VISITORS: dict[str, Callable[[Column], Column]] = {
    "text": _text_part, **{kind: _attachment(kind) for kind in TOKENS_PER_UNIT}}


def visit(part: Column) -> Column:
    """What stands for a part in the formatted text; parts of unknown kind count as text."""
    out = None
    for kind, rule in VISITORS.items():
        out = F.when(part["kind"] == kind, rule(part)) if out is None else out.when(part["kind"] == kind, rule(part))
    return out.otherwise(_text_part(part))


def text_parts(text: Column) -> Column:
    """A plain text message as a list of parts."""
    empty = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), empty.cast("string").alias("reference"),
                            empty.cast("int").alias("units")))


def format_chats(messages: DataFrame, parts: Column, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", trained_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with its loss mask and attachments.

    Messages are ordered by turn, equal turns by role and content; repeated rows
    are turns of their own and rows with a null conversation id form one
    conversation. A null role or text is empty.

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``segments`` (pieces of the
    formatted text in order, with ``loss`` true where the model is trained: the
    content of ``trained_role`` turns, without markers) and ``attachments``
    (kind, reference and expanded tokens, in placeholder order).
    """
    role = F.replace(escape(F.coalesce(F.col(role_col), F.lit(""))), F.lit("|"), F.lit("|~"))
    parts = F.coalesce(parts, F.array().cast(f"array<{PART}>"))
    known = F.array(*[F.lit(k) for k in TOKENS_PER_UNIT])
    rates = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    attached = F.transform(
        F.filter(parts, lambda p: F.coalesce(F.array_contains(known, F.coalesce(p["kind"], F.lit(""))), F.lit(False))),
        lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"),
                           (rates[p["kind"]] * F.coalesce(p["units"], F.lit(1))).alias("tokens")))
    turns = messages.select(
        F.col(conv_col).alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), role.alias("role"),
                 F.array_join(F.transform(parts, visit), "").alias("content"),
                 F.coalesce(F.col(role_col) == trained_role, F.lit(False)).alias("trained"),
                 attached.alias("attached")).alias("message"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("messages", lambda m: F.array(
        piece(F.concat(F.lit("<|"), m["role"], F.lit("|>")), F.lit(False)), piece(m["content"], m["trained"]),
        piece(F.lit(END), F.lit(False)))))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))
            .withColumn("segments", segments)
            .select("conv_id", F.size("messages").cast("long").alias("n_turns"),
                    F.array_join("segments.text", "").alias("formatted"), "segments",
                    F.flatten("messages.attached").alias("attachments")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), unescaped."""
    turns = F.split(formatted, "<\\|end\\|>\\n", -1)
    body = lambda t: F.substring_index(t, "|>", 1)
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.struct(
        unescape(F.replace(F.substr(body(t), F.lit(3)), F.lit("|~"), F.lit("|"))).alias("role"),
        unescape(F.substr(t, F.length(body(t)) + 3)).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, in order, unescaped."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Format plain text conversations and digest what can be read back from the result."""
    chats = format_chats(conversations, text_parts(F.col("text")))
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.withColumn("trained", trained_text(F.col("segments")))
            .select("conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
