"""Chat formatting: one training text per conversation, with its loss mask.

The template, with ``<|`` and ``|>`` around every control word::

    <|user|>first text<|end|><|assistant|>an answer<|end|>

Adjacent turns of one role share a header; ``<|also|>`` separates their texts,
so that every turn can be read back. Inside texts and roles a backslash goes
between ``<`` and ``|`` (one more if there are some already), so no text can
hold a control string, and taking one away restores it exactly.

Conversations are formatted by sorting and folding arrays of turns, with
built-in functions only.

Defined cases: a null text is empty, a null role is the role ``""``; turns are
ordered by turn number (null first), then role and text; repeated rows are kept
as turns of their own; an empty table gives an empty result; other columns of
the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
ALSO = "<|also|>"
HEADER = r"^<\|((?s:.*?))\|>"


def escape(text: Column) -> Column:
    """``text`` without any control string, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role(name: Column) -> Column:
    """A role as it stands in a header, which ``|>`` must not close early."""
    return F.regexp_replace(escape(F.coalesce(name, F.lit(""))), r"\|(\\*)>", r"|\\$1>")


def _read_role(block: Column) -> Column:
    return unescape(F.regexp_replace(F.regexp_extract(block, HEADER, 1), r"\|\\(\\*)>", r"|$1>"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``, the places
    (``start`` from 0, ``length``, in code points of ``formatted``) of the
    assistant's texts, in order."""
    turn = F.struct(
        F.col("turn"),
        _role(F.col("role")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("c_turns"))
    # What stands before and after each text depends on its neighbours' roles.
    pieces = sorted_turns.select(
        "conv_id",
        F.inline(F.array(F.struct(F.expr(f"""transform(c_turns, (t, i) -> named_struct(
            'before', if(i > 0 and get(c_turns, i - 1).role = t.role, '{ALSO}', concat('<|', t.role, '|>')),
            'text', t.text,
            'after', if(get(c_turns, i + 1).role = t.role, '', '{END}'),
            'learn', t.role = 'assistant'))""").alias("c_pieces")))),
    )
    spans = F.expr("""aggregate(c_pieces,
        named_struct('at', 0L, 'spans', cast(array() as array<struct<start: bigint, length: bigint>>)),
        (a, p) -> named_struct(
            'at', a.at + length(p.before) + length(p.text) + length(p.after),
            'spans', if(p.learn, concat(a.spans, array(named_struct(
                'start', a.at + length(p.before), 'length', cast(length(p.text) as bigint)))), a.spans)),
        a -> a.spans)""")
    text = F.array_join(F.transform("c_pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "")
    return pieces.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """The inverse: per ``conv_id`` the ``turns`` (role, text) that the formatted
    text holds, ``loss_text`` (all text under the loss mask, unescaped) and
    ``formatted_chars``."""
    blocks = F.expr("slice(split(formatted, '<[|]end[|]>'), 1, size(split(formatted, '<[|]end[|]>')) - 1)")
    turns = F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.regexp_replace(b, HEADER, ""), r"<\|also\|>"),
        lambda t: F.struct(_read_role(b).alias("role"), unescape(t).alias("text")),
    )))
    learned = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int"))))
    return formatted.select(
        "conv_id", turns.alias("turns"), F.array_join(learned, "").alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
