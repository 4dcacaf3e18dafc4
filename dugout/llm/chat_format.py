"""Chat records of differing layouts as one canonical text with a loss mask.

A record's nested field paths are hashed to a fingerprint, which selects the
declared mapping that turns the record into (role, text) turns. Turns are
written in one template whose control strings can't come from a text: inside
texts they carry a backslash that reading removes again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.arrays import running

TURN = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """``paths``: the record's fields as ``field_paths`` writes them; ``turns``: SQL over the variant ``record``."""

    name: str
    paths: str
    turns: str


def _field(path: str) -> str:
    return f"variant_get(record, '$.{path}', 'string')"


def _turns(**fields: str) -> str:
    """An array of turns, one for each role and top-level field."""
    return f"array({', '.join(f"struct('{role}' AS role, {_field(path)} AS text)" for role, path in fields.items())})"


def _list(path: str, role: str, text: str) -> str:
    items = f"variant_get(record, '$.{path}', 'array<struct<{role}:string,{text}:string>>')"
    names = "map('human', 'user', 'gpt', 'assistant', 'bot', 'assistant')"
    return f"transform({items}, t -> struct(coalesce({names}[t.`{role}`], t.`{role}`) AS role, t.`{text}` AS text))"


#: Messages, human/gpt exchanges, prompts with an answer, instructions with and without input, single turns.
LAYOUTS = (
    Layout("messages", "OBJECT<messages: ARRAY<OBJECT<content, role>>>", _list("messages", "role", "content")),
    Layout("exchanges", "OBJECT<conversations: ARRAY<OBJECT<from, value>>>", _list("conversations", "from", "value")),
    Layout("prompt_response", "OBJECT<prompt, response>", _turns(user="prompt", assistant="response")),
    Layout("prompt_completion", "OBJECT<completion, prompt>", _turns(user="prompt", assistant="completion")),
    Layout("instruction", "OBJECT<instruction, output>", _turns(user="instruction", assistant="output")),
    Layout("instruction_input", "OBJECT<input, instruction, output>",
           f"array(struct('user' AS role, concat_ws('\\n', {_field('instruction')}, nullif({_field('input')}, '')) "
           f"AS text), struct('assistant' AS role, {_field('output')} AS text))"),
    Layout("turn", "OBJECT<role, text>", f"array(struct({_field('role')} AS role, {_field('text')} AS text))"),
)


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, without the types of its values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z_]+(\([0-9, ]+\))?", "")


def canonical_turns(records: DataFrame, record_col: str, keep: list[str],
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn: the ``keep`` columns, layout, part (from 0), role, text.

    A record whose fingerprint no layout has keeps one row with a null
    layout and part, so that nothing is lost unseen. Null roles and texts are empty.
    """
    known = F.create_map(*[x for layout in layouts for x in (F.xxhash64(F.lit(layout.paths)), F.lit(layout.name))])
    found = records.select(*keep, F.col(record_col).alias("record")).withColumn(
        "layout", F.try_element_at(known, F.xxhash64(field_paths(F.col("record")))))
    turns = F.lit(None).cast(TURN)
    for layout in layouts:
        turns = F.when(F.col("layout") == layout.name, F.expr(layout.turns)).otherwise(turns)
    return found.select(*keep, "layout", F.posexplode_outer(turns).alias("part", "said")).select(
        *keep, "layout", "part", F.coalesce("said.role", F.lit("")).alias("role"),
        F.coalesce("said.text", F.lit("")).alias("text"))


def escaped(text: Column) -> Column:
    """``text`` with each backslash doubled and one put inside each control string of common templates."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[|])(?=\||>|/?s>|/?INST\]|<?/?SYS>)", r"$1\\")


def unescaped(text: Column) -> Column:
    """Undoes ``escaped``: single backslashes go, double ones become one."""
    return F.replace(F.regexp_replace(text, r"(?<!\\)\\(?!\\)", ""), F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame, id_col: str, order: list[str], trained: str = "assistant") -> DataFrame:
    """One row per conversation: id, formatted, loss_spans (start and length of each trained text, from 0).

    A turn is ``<|role|>``, a line break, the escaped text, ``<|end|>`` and a
    line break. Turns follow ``order``; those that tie follow role and text,
    and repeated rows are repeated turns. A null id is a conversation of its own.
    """
    head = F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>\n"))
    body = escaped(F.col("text"))
    place = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate([*order, "role", "text"])])
    pieces = turns.where("layout IS NOT NULL").select(
        F.col(id_col), F.struct(place.alias("place"), F.length(head).alias("skip"), F.length(body).alias("size"),
                                (F.col("role") == trained).alias("trained"),
                                F.concat(head, body, F.lit("<|end|>\n")).alias("piece")).alias("turn"))
    whole = pieces.groupBy(id_col).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    starts = running(F.transform("turns", lambda t: F.length(t["piece"])), lambda at, size: at + size)
    placed = F.zip_with("turns", starts, lambda t, at: F.struct(
        t["trained"].alias("trained"), (at + t["skip"]).alias("start"), t["size"].cast("long").alias("size")))
    spans = F.transform(F.filter(placed, lambda s: s["trained"]), lambda s: F.struct(s["start"], s["size"]))
    return whole.select(id_col, F.array_join(F.col("turns.piece"), "").alias("formatted"), spans.alias("loss_spans"))


def read_chats(chats: DataFrame, id_col: str) -> DataFrame:
    """Formatted conversations read back: id, turns (role, text), loss_text, formatted."""
    parts = F.filter(F.split("formatted", r"<\|end\|>\n", -1), lambda p: p != "")
    turns = F.transform(parts, lambda p: F.struct(
        unescaped(F.regexp_extract(p, r"(?s)^<\|(.*?)\|>\n", 1)).alias("role"),
        unescaped(F.regexp_extract(p, r"(?s)^<\|.*?\|>\n(.*)$", 1)).alias("text")))
    loss = F.transform("loss_spans", lambda s: unescaped(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["size"].cast("int"))))
    return chats.select(id_col, turns.alias("turns"), F.array_join(loss, "").alias("loss_text"), "formatted")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats ``conversations`` (conv_id, turn, role, text) and digests what reading the output gives back.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break for each
    turn), loss_chars and loss_sha256 (the trained texts, joined), formatted_chars.
    """
    records = conversations.select(
        "conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    chats = format_chats(canonical_turns(records, "record", ["conv_id", "turn"]), "conv_id", ["turn", "part"])
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(chats, "conv_id").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
