"""Chat formatting with typed content parts.

A message is a list of parts: text, or a reference to an image, an audio
recording or a document. Formatting visits the parts in order: text is
escaped, and every attachment becomes a numbered placeholder whose reference
and token count are recorded. Messages are framed by control strings that all
begin with ``<|``. Texts can't hold or complete one, since a backslash stands
before every bar and backslash of theirs; taking it away restores the text.

The formatted conversation is a list of segments, each with its loss flag; the
model learns from the texts of assistants only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Tokens that stand for an attachment, per unit of its size: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
LEARNED_ROLE = "assistant"

PARTS_TYPE = "array<struct<type:string,text:string,ref:string,units:double>>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text: Column | str) -> Column:
    """A message that is only text, as content parts; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    part = F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units"))
    return F.array(part)


def _visit(part: Column, number: Column) -> Column:
    """What a part becomes in the conversation."""
    placeholder = F.concat(F.lit("<|"), part["type"], F.lit(":"), number.cast("string"), F.lit("|>"))
    return F.when(part["type"].isin(*TOKENS_PER_UNIT), placeholder).otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def _tokens(part: Column) -> Column:
    rate = F.coalesce(*(F.when(part["type"] == kind, F.lit(n)) for kind, n in TOKENS_PER_UNIT.items()))
    return F.ceil(rate * F.greatest(F.coalesce(part["units"], F.lit(1.0)), F.lit(0.0))).cast("long")


def format_conversations(turns: DataFrame, parts_col: str = "parts", id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role") -> DataFrame:
    """One row per conversation: (id, formatted, segments, attachments).

    ``segments`` are (text, learned) in order and make up ``formatted``;
    ``attachments`` are (turn, part, type, ref, tokens), part being the number
    in the placeholder. Rows are ordered by turn, null first, and by role and
    content where turns tie; repeated rows stay. A null role is an empty one,
    null parts are an empty message, and a part of unknown type counts as
    text. A conversation is one output row and so has to fit into a task."""
    parts = F.coalesce(F.col(parts_col).cast(PARTS_TYPE), F.array().cast(PARTS_TYPE))
    learned = F.coalesce(F.col(role_col) == LEARNED_ROLE, F.lit(False))
    pieces = F.transform(parts, lambda p, i: F.struct(_visit(p, i + 1).alias("text"), (learned & ~F.coalesce(p["type"].isin(*TOKENS_PER_UNIT), F.lit(False))).alias("learned")))
    frame = lambda text: F.struct(text.alias("text"), F.lit(False).alias("learned"))
    head = F.concat(F.lit(TURN), escape(F.coalesce(F.col(role_col).cast("string"), F.lit(""))), F.lit(SAYS))
    attached = F.filter(
        F.transform(parts, lambda p, i: F.struct(F.col(turn_col).alias("turn"), (i + 1).alias("part"), p["type"].alias("type"), p["ref"].alias("ref"), _tokens(p).alias("tokens"))),
        lambda a: a["tokens"].isNotNull(),
    )
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.struct(
            F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
            F.concat(F.array(frame(head)), pieces, F.array(frame(F.lit(END)))).alias("segments"), attached.alias("attachments"),
        ).alias("message"),
    )
    messages = rows.groupBy("id").agg(F.sort_array(F.collect_list("message")).alias("m")).select("id", F.flatten("m.segments").alias("segments"), F.flatten("m.attachments").alias("attachments"))
    return messages.select(F.col("id").alias(id_col), F.array_join("segments.text", "").alias("formatted"), "segments", "attachments")


def read_turns(formatted: Column | str) -> Column:
    """The (role, text) of every turn, read back from a formatted
    conversation; placeholders stay in the text."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    part = lambda t, i: unescape(F.get(F.split(t, r"<\|says\|>|<\|end\|>", 3), F.lit(i)))
    return F.transform(turns, lambda t: F.struct(part(t, 0).alias("role"), part(t, 1).alias("text")))


def learned_text(segments: Column | str) -> Column:
    """All text under the loss mask, in order and unescaped."""
    segments = F.col(segments) if isinstance(segments, str) else segments
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text conversations (conv_id, turn, role, text) and sum up what
    can be read back from them: conv_id, n_turns, turns_sha256 (of role,
    newline, text, newline per turn), loss_chars and loss_sha256 (text under
    the loss mask), formatted_chars."""
    made = format_conversations(turns.withColumn("parts", text_parts("text")))
    read = made.select("conv_id", "formatted", read_turns("formatted").alias("turns"), learned_text("segments").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
