"""Chat logs to training text: events are folded into messages, messages are rendered.

A log holds, for each turn of a conversation, events in sequence: a ``message``
starts one, a ``delta`` adds streamed text, an ``edit`` replaces the text, and a
``regenerate`` drops it before it is streamed anew.  Turns are folded each by
itself, so a long conversation is spread over tasks until its few final texts are
put together.

The template marks each turn.  Control strings inside a text get one backslash
more between ``<`` and ``|``, so no text can end a turn, and reading back takes
just that one away.  The loss mask covers the assistants' texts, without markers.

Defined results: a NULL text or role is empty; several messages in one turn stay
several, ordered by sequence, role and text; events before any message start one;
rows without a turn come first; columns beside the named ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, ROLE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|n|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def folded(events: DataFrame) -> DataFrame:
    """conv_id, turn and messages (role, text) from ``events`` (conv_id, turn, seq, kind, role, text)."""
    event = F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = events.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list(event)).alias("events"))
    opens = F.filter(F.transform("events", lambda e, i: F.when((i == 0) | (e["kind"] == "message"), i)), lambda i: i.isNotNull())
    turns = turns.select("*", opens.alias("opens"), F.size("events").alias("n"))
    own = F.zip_with("opens", F.concat(F.slice("opens", F.lit(2), F.size("opens")), F.array("n")), lambda a, b: F.slice("events", a + 1, b - a))

    def message(events: Column) -> Column:
        reset = F.array_max(F.transform(events, lambda e, i: F.when((e["kind"] != "delta") | (i == 0), i)))
        text = F.array_join(F.transform(F.slice(events, reset + 1, F.size(events)), lambda e: e["text"]), "")
        return F.struct(F.element_at(events, 1)["role"].alias("role"), text.alias("text"))

    return turns.select("conv_id", "turn", F.transform(own, message).alias("messages"))


def rendered(turns: DataFrame) -> DataFrame:
    """conv_id and ``segments`` (text, loss) of each conversation: joined, their texts are the training text."""
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "messages"))).alias("turns"))

    def segments(m: Column) -> Column:
        role = F.replace(escaped(m["role"]), F.lit("\n"), F.lit(ROLE_BREAK))
        parts = ((F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)), (escaped(m["text"]), m["role"] == LEARNED_ROLE), (F.lit(END), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    messages = F.flatten(F.transform("turns", lambda t: t["messages"]))
    return whole.select("conv_id", F.flatten(F.transform(messages, segments)).alias("segments"))


def turns_of(formatted: Column) -> Column:
    """Reads the turns (role, text) back from a training text."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(part: Column) -> Column:
        halves = F.split(F.substring(part, F.lit(len(START) + 1), F.length(part)), "\n", 2)
        role = F.replace(F.element_at(halves, 1), F.lit(ROLE_BREAK), F.lit("\n"))
        return F.struct(unescaped(role).alias("role"), unescaped(F.element_at(halves, 2)).alias("text"))

    return F.transform(parts, turn)


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Finished conversations (conv_id, turn, role, text) as a log with one event for each row."""
    return conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation's training text, with digests of its turns and of the text under the loss mask as read back."""
    rows = rendered(folded(conversation_events(conversations)))
    rows = rows.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                       F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("learned"))
    rows = rows.select("*", turns_of(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "formatted")
