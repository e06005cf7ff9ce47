"""Chat formatting: prompt, instruction and message layouts become one training text.

Datasets keep conversations in different shapes.  Each known shape is a declarative
``Layout``: the field paths it needs and the turns they hold.  The sorted paths of a
table or of a JSON record are hashed, restricted to the fields a layout names, and the
layout whose own hash is equal does the conversion.  Everything is built from SQL
functions, so it runs inside the JVM.

Defined results: a NULL text or role counts as empty; turns order by turn number (NULL
first), then role, then text; repeated rows stay repeated turns; extra columns are
ignored; a record that fits no layout has no turns; an empty table gives an empty table.
One conversation is one output row, so its turns meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

# Control strings of this and of other common templates, after their first character.
# A backslash behind that character disarms them; one more is added where some stand.
_TAILS = r"(\||/?s>|/?INST\])"
_ARMED = r"([<\[])(\\*)" + _TAILS
_DISARMED = r"([<\[])\\(\\*)" + _TAILS


@dataclass(frozen=True)
class Layout:
    """One way to store a conversation.

    ``each`` names a list of messages with a ``role`` and a ``text`` field; without it
    ``turns`` lists (role, fields) pairs, the fields of one turn joined by a blank line.
    ``order`` names the turn number of a table that stores one turn per row, with its
    ``role`` and ``text`` beside it.
    """

    name: str
    each: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    order: str = ""

    @property
    def paths(self) -> tuple[str, ...]:
        if self.order:
            return (self.order, self.role, self.text)
        if self.each:
            return (f"{self.each}[].{self.role}", f"{self.each}[].{self.text}")
        return tuple(field for _, fields in self.turns for field in fields)


# The first layout that matches is used, so the more specific ones come first.
LAYOUTS = (
    Layout("messages", each="messages", role="role", text="content"),
    Layout("from_value", each="conversations", role="from", text="value"),
    Layout("instruction_input", turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("instruction", turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("system_prompt", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("prompt_response", turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("prompt_completion", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("question_answer", turns=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout("turn_rows", order="turn", role="role", text="text"),
    Layout("turn_content_rows", order="turn", role="role", text="content"),
)
# The layouts that hold a whole conversation in one record.
RECORD_LAYOUTS = tuple(layout for layout in LAYOUTS if not layout.order)

# Speaker names that stand for a canonical role.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: Iterable[str]) -> str:
    """SHA-256 over the sorted, distinct field paths of a layout."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def schema_paths(schema: T.StructType) -> set[str]:
    """Field paths of a table: ``a``, ``a.b`` in a struct, ``a[].b`` in a list of structs."""
    found: set[str] = set()
    for field in schema.fields:
        kind, prefix = field.dataType, field.name
        found.add(prefix)
        if isinstance(kind, T.ArrayType):
            kind, prefix = kind.elementType, f"{prefix}[]"
        if isinstance(kind, T.StructType):
            found.update(f"{prefix}.{path}" for path in schema_paths(kind))
    return found


def _canonical_role(role: Column) -> Column:
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    return F.coalesce(names[F.coalesce(role, F.lit(""))], role, F.lit(""))


def _turns(layout: Layout, field: Callable[[str], Column]) -> Column:
    """The conversation as array<struct<role, text>>."""
    if layout.each:
        return F.transform(
            field(layout.each),
            lambda m: F.struct(
                _canonical_role(m[layout.role]).alias("role"), F.coalesce(m[layout.text], F.lit("")).alias("text")
            ),
        )
    turns = []
    for role, names in layout.turns:
        parts = F.filter(F.array(*(field(n).cast("string") for n in names)), lambda part: F.length(part) > 0)
        turns.append(F.struct(F.lit(role).alias("role"), F.array_join(parts, "\n\n").alias("text")))
    return F.array(*turns)


def turns_of_table(table: DataFrame, key: str) -> DataFrame:
    """(key, turns) of a table in a known layout, chosen by the fingerprint of its fields."""
    paths = schema_paths(table.schema)
    for layout in LAYOUTS:
        if fingerprint(paths & set(layout.paths)) == fingerprint(layout.paths):
            if layout.order:
                return turns_of_rows(table, key, layout.order, layout.role, layout.text)
            return table.select(F.col(key), _turns(layout, F.col).alias("turns"))
    raise ValueError(f"no known conversation layout has only fields among {sorted(paths)}")


def turns_of_records(records: DataFrame, key: str, column: str) -> DataFrame:
    """(key, layout, turns) of JSON records whose layouts differ from row to row."""
    raw = F.col(column)

    def keys(at: Column, prefix: str = "") -> Column:
        names = F.coalesce(F.json_object_keys(at), F.array().cast("array<string>"))
        return F.transform(names, lambda name: F.concat(F.lit(prefix), name))

    lists = sorted({layout.each for layout in RECORD_LAYOUTS if layout.each})
    nested = [keys(F.get_json_object(raw, f"$.{name}[0]"), f"{name}[].") for name in lists]
    fields = {f: "string" for layout in RECORD_LAYOUTS for _, names in layout.turns for f in names}
    fields |= {lay.each: f"array<struct<`{lay.role}`:string,`{lay.text}`:string>>" for lay in RECORD_LAYOUTS if lay.each}
    schema = ", ".join(f"`{name}` {kind}" for name, kind in fields.items())
    parsed = records.select(F.col(key), F.concat(keys(raw), *nested).alias("paths"), F.from_json(raw, schema).alias("record"))
    layout_name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in reversed(RECORD_LAYOUTS):
        own = F.array_sort(F.array_intersect("paths", F.array(*(F.lit(p) for p in layout.paths))))
        fits = F.sha2(F.array_join(own, "\n"), 256) == fingerprint(layout.paths)
        layout_name = F.when(fits, layout.name).otherwise(layout_name)
        turns = F.when(fits, _turns(layout, lambda name: F.col("record")[name])).otherwise(turns)
    return parsed.select(key, layout_name.alias("layout"), turns.alias("turns"))


def turns_of_rows(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(key, turns) of a table that stores one turn per row; roles stay as they are stored."""
    said = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    ordered = rows.groupBy(key).agg(F.sort_array(F.collect_list(said)).alias("said"))
    return ordered.select(key, F.transform("said", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def escape(text: Column) -> Column:
    """Disarm control strings; ``unescape`` gives the text back exactly."""
    return F.regexp_replace(text, _ARMED, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _DISARMED, "$1$2$3")


def format_turns(conversations: DataFrame, key: str, trained_role: str = "assistant") -> DataFrame:
    """(key, formatted, loss_spans): the training text and the spans that carry loss.

    A span is (start, length) in code points from 0, and covers the text of one turn of
    ``trained_role`` without its markers.
    """
    escaped = conversations.select(
        key,
        F.transform(
            "turns",
            lambda t: F.struct(
                F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE)).alias("head"),
                escape(t["text"]).alias("body"),
                (t["role"] == trained_role).alias("trained"),
            ),
        ).alias("parts"),
    )
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["head"])
        span = F.array(F.struct(start.alias("start"), F.length(part["body"]).alias("length")))
        return F.struct(
            (start + F.length(part["body"]) + len(END)).alias("at"),
            F.when(part["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return escaped.select(
        key, text.alias("formatted"), F.aggregate("parts", none, add, lambda done: done["spans"]).alias("loss_spans")
    )


def read_back(formatted: DataFrame, key: str) -> DataFrame:
    """(key, formatted, turns, trained_texts) parsed from the output of ``format_turns``."""
    pieces = F.split("formatted", END.replace("|", r"\|"))
    cut = formatted.select(key, "formatted", "loss_spans", F.slice(pieces, 1, F.size(pieces) - 1).alias("pieces"))
    turns = F.transform(
        "pieces",
        lambda p: F.struct(
            unescape(F.substring_index(F.substring(p, len(START) + 1, 2**31 - 1), MESSAGE, 1)).alias("role"),
            unescape(F.substring_index(p, MESSAGE, -1)).alias("text"),
        ),
    )
    trained = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
    )
    return cut.select(key, "formatted", turns.alias("turns"), trained.alias("trained_texts"))
