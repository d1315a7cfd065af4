"""Chat formatting: records of different layouts become one template with a loss mask.

The nested field paths a record fills are hashed into a fingerprint. Each known fingerprint selects
a declarative mapping, a SQL expression that gives the record's turns. A new layout is one more
entry in ``LAYOUTS``.

The template writes each turn as ``### role: text</turn>`` and a newline. Inside texts and roles
control strings are broken up with backslashes, so a text can hold them and still be read back.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.walks import collect_in_order, in_blocks

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TURNS_TYPE = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    paths: tuple[str, ...]
    turns: str


LAYOUTS = [
    Layout(("messages[].content", "messages[].role"),
           "transform(messages, m -> struct(m.role, m.content))"),
    Layout(("messages[].role", "messages[].text"),
           "transform(messages, m -> struct(m.role, m.text))"),
    Layout(("conversations[].from", "conversations[].value"),
           "transform(conversations, m -> struct(case m.from when 'human' then 'user'"
           " when 'gpt' then 'assistant' else m.from end, m.value))"),
    Layout(("instruction", "output"),
           "array(named_struct('role', 'user', 'text', instruction), named_struct('role', 'assistant', 'text', output))"),
    Layout(("input", "instruction", "output"),
           "array(named_struct('role', 'user', 'text', concat_ws('\\n', instruction, nullif(input, ''))), named_struct('role', 'assistant', 'text', output))"),
    Layout(("prompt", "response"), "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', response))"),
    Layout(("completion", "prompt"), "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', completion))"),
]
KNOWN_FIELDS = {path.split("[]")[0] for layout in LAYOUTS for path in layout.paths}
JSON_RECORD = ("messages array<struct<role:string,content:string>>, conversations array<struct<`from`:string,"
               "value:string>>, instruction string, input string, output string, prompt string,"
               " response string, completion string")


def fingerprint(paths: tuple[str, ...]) -> str:
    """Hash of a set of nested field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _paths(records: DataFrame) -> dict[str, list[str]]:
    """Nested paths below each column that some layout knows; other columns play no part."""
    found = {}
    for field in records.schema.fields:
        if field.name in KNOWN_FIELDS:
            element = getattr(field.dataType, "elementType", None)
            found[field.name] = ([f"{field.name}[].{inner}" for inner in sorted(element.names)]
                                 if hasattr(element, "names") else [field.name])
    return found


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``layout`` (the record's fingerprint) and ``turns`` (role and text of each turn).

    A field counts as present where it is not null, so one table may mix layouts. Records of an
    unknown layout keep their fingerprint and get null turns. Null roles and texts become empty.
    """
    paths = _paths(records)
    present = F.concat(*[F.when(F.col(name).isNotNull(), F.array(*map(F.lit, inner))).otherwise(F.array().cast("array<string>"))
                         for name, inner in paths.items()], F.array().cast("array<string>"))
    turns = F.lit(None).cast(TURNS_TYPE)
    available = {p for inner in paths.values() for p in inner}
    for layout in LAYOUTS:
        if available.issuperset(layout.paths):
            turns = F.when(F.col("layout") == fingerprint(layout.paths),
                           F.expr(layout.turns).cast(TURNS_TYPE)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                   F.coalesce(t["text"], F.lit("")).alias("text")))
    return (records.withColumn("layout", F.sha2(F.array_join(F.array_sort(present), "\n"), 256))
            .withColumn("turns", filled))


def canonical_turns_from_json(records: DataFrame, json: str) -> DataFrame:
    """``canonical_turns`` for a column of JSON objects, each in a layout of its own."""
    parsed = records.select("*", F.from_json(json, JSON_RECORD).alias("__record"))
    kept = [c for c in records.columns if c not in KNOWN_FIELDS]
    return canonical_turns(parsed.select(*[F.col(f"`{c}`") for c in kept], "__record.*")).select(*kept, "layout", "turns")


def escape(text: Column) -> Column:
    """Break up control strings so that none of them occurs in the result."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    text = F.replace(text, F.lit("### "), F.lit("#\\## "))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_turns(records: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to records with ``turns``.

    ``loss_spans`` lists start and length, in code points of ``formatted``, of each text spoken by
    ``loss_role``. Null turns give null; an empty list of turns gives an empty text.
    """
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN_START), F.replace(escape(t["role"]), F.lit(":"), F.lit("\\:")), F.lit(ROLE_END)).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == loss_role).alias("learned")))
    walked = collect_in_order(F.col("__pieces"), lambda done, p: F.struct(
        (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(TURN_END)).alias("at"),
        F.when(p["learned"], F.array_append(done["found"], F.struct(
            (done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))))
        .otherwise(done["found"]).alias("found")), "array<struct<start:int,length:int>>")
    written = F.array_join(F.transform("__pieces", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), "")
    return (records.withColumn("__pieces", pieces).withColumn("formatted", written)
            .withColumn("loss_spans", walked).drop("__pieces"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: the inverse of ``format_turns``."""
    head = r"(?s)^### ((?:[^\\:]|\\.)*+): "
    blocks = F.split(formatted, TURN_END)
    return F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda block: F.struct(
        unescape(F.regexp_extract(block, head, 1)).alias("role"),
        unescape(F.regexp_replace(block, head, "")).alias("text")))


def read_learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    def read(block: Column) -> Column:
        """Spans are looked up from the start of their block, not of the whole text."""
        first, last = F.get(block, F.lit(0)), F.element_at(block, -1)
        stretch = F.substring(formatted, first["start"] + 1, last["start"] + last["length"] - first["start"])
        return F.aggregate(F.array(stretch), F.lit(""), lambda _, part: F.array_join(F.transform(
            block, lambda s: unescape(F.substring(part, s["start"] - first["start"] + 1, s["length"]))), ""))

    return F.array_join(F.transform(F.filter(in_blocks(loss_spans), lambda block: F.size(block) > 0), read), "")


def messages_from_turn_rows(rows: DataFrame) -> DataFrame:
    """One record per conversation from rows of ``conv_id, turn, role, text``.

    Turns are ordered by number (nulls first), then role and text, so repeated turn numbers have a
    fixed order; repeated rows stay repeated turns.
    """
    turn = F.struct("turn", "role", "text")
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("messages")).withColumn(
        "messages", F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))))


def conversation_report(rows: DataFrame) -> DataFrame:
    """Format conversations given as turn rows and summarise what a reader of the output finds.

    Turn and loss digests are taken from the formatted text, not from the input.
    """
    records = format_turns(canonical_turns(messages_from_turn_rows(rows)))
    back = records.select("conv_id", "layout", "formatted", read_turns(F.col("formatted")).alias("turns"),
                          read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "layout")
