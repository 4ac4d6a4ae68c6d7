"""Chat formatting: records of many layouts become one template with a loss mask.

A record's fingerprint is the hash of its nested field paths, whatever their
values.  It selects a declarative mapping that turns the record into turns of
role and text.  The turns are written as segments: their texts joined are the
training text, and only the texts of assistant turns are marked for the loss.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>\n"
#: Escapes for texts and roles, in the order in which they are written; read in reverse.
#: Every control string begins with the second, and a role ends at the first line break.
ESCAPES = (("␛", "␛0"), ("<|", "␛1"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "␛2"))
TURNS = "array<struct<role: string, text: string>>"
#: Spark reads JSON texts below this many bytes whatever the length of their strings.
SURELY_READ = 20_000_000


@dataclass(frozen=True)
class Layout:
    """How records with the fields of one of ``examples`` become turns.

    Either ``turns`` lists a role and the path of its text for each turn, where
    missing and empty optional texts give no turn, or ``messages`` is the path of
    an array whose items hold the role and the text in the fields ``role`` and
    ``text``.  ``names`` renames roles.
    """

    examples: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    messages: str = ""
    role: str = "role"
    text: str = "content"
    names: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(('{"messages": [{"role": "", "content": ""}]}', '{"messages": []}'), messages="$.messages"),
    Layout(('{"conversations": [{"from": "", "value": ""}]}', '{"conversations": []}'), messages="$.conversations", role="from", text="value",
           names=(("human", "user"), ("gpt", "assistant"))),
    Layout(('{"prompt": "", "completion": ""}',), turns=(("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout(('{"prompt": "", "response": ""}',), turns=(("user", "$.prompt"), ("assistant", "$.response"))),
    Layout(('{"instruction": "", "input": "", "output": ""}', '{"instruction": "", "output": ""}'),
           turns=(("user", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")), optional=("$.input",)),
)


def fingerprint(record: Column) -> Column:
    """Hash of a JSON text's nested field paths; the types and values of the fields do not matter.

    A text that can't be read and may be too large for it raises an error.
    """
    too_large = F.raise_error(F.lit("A JSON record is too large to be read, or no JSON; pass large records as nested columns")).cast("string")
    paths = F.coalesce(F.schema_of_variant(F.try_parse_json(record)), F.when(F.octet_length(record) >= SURELY_READ, too_large))
    return F.xxhash64(F.regexp_replace(paths, r": [A-Z]+(\(\d+,\d+\))?(?=[,>])", ""))


def _example(kind: DataType) -> dict | list | str:
    """A record with the fields of a column's type."""
    if isinstance(kind, StructType):
        return {field.name: _example(field.dataType) for field in kind}
    return [_example(kind.elementType)] if isinstance(kind, ArrayType) else ""


def _in_json(record: Column) -> Callable[[str, str], Column]:
    """Reads the value at a path of a JSON text as a type."""
    return lambda path, kind: F.try_variant_get(F.try_parse_json(record), path, kind)


def _in_columns(record: Column) -> Callable[[str, str], Column]:
    """Reads the value at a path of nested columns as a type."""

    def value(path: str, kind: str) -> Column:
        found = reduce(lambda outer, name: outer[name], path.removeprefix("$.").split("."), record)
        return found.cast(kind) if kind == "string" else found

    return value


def _turns(value: Callable[[str, str], Column], layout: Layout) -> Column:
    """The turns of a record, by its layout; null texts are empty."""
    if layout.messages:
        items = value(layout.messages, f"array<struct<`{layout.role}`: string, `{layout.text}`: string>>")

        def turn(item: Column) -> Column:
            role = item[layout.role].cast("string")
            named = role
            for old, new in layout.names:
                named = F.when(role == old, new).otherwise(named)
            return F.struct(F.coalesce(named, F.lit("")).alias("role"), F.coalesce(item[layout.text].cast("string"), F.lit("")).alias("text"))

        return F.transform(items, turn)
    texts = [(path, F.struct(F.lit(role).alias("role"), F.coalesce(value(path, "string"), F.lit("")).alias("text"))) for role, path in layout.turns]
    return F.filter(F.array(*(F.when((turn["text"] != "") if path in layout.optional else F.lit(True), turn) for path, turn in texts)), lambda t: t.isNotNull())


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, columns: tuple[str, ...] = ("record",)) -> DataFrame:
    """(conv_id, layout, turns) for rows of conv_id and a record.

    The record is the first of ``columns`` that is not null.  Each of them is JSON
    text or a struct; a struct has the fields of its type, and no limit but that of
    a row.  JSON text too large to be read raises an error.  ``layout`` is the position of the mapping used.  It is null, and the
    conversation has no turns, if the record is null, is no JSON or has fields
    that no mapping names.
    """
    examples = [(i, e) for i, layout in enumerate(layouts) for e in layout.examples]
    known = records.sparkSession.createDataFrame(examples, "layout int, example string").select("layout", fingerprint(F.col("example")).alias("hash")).collect()
    of_types = {c: json.dumps(_example(records.schema[c].dataType)) for c in columns if isinstance(records.schema[c].dataType, StructType)}
    of_texts = {c: f"hash_{i}" for i, c in enumerate(columns) if c not in of_types}
    marked = records.select("conv_id", *columns, *(fingerprint(F.col(c)).alias(name) for c, name in of_texts.items()))
    type_hashes = records.sparkSession.createDataFrame([*of_types.items()], "name string, example string").select("name", fingerprint(F.col("example")).alias("hash")).collect()
    hashes = {r.name: r.hash for r in type_hashes}
    layout, turns = F.lit(None).cast("int"), F.array().cast(TURNS)
    for column in reversed(columns):
        record, own_layout, own_turns = F.col(column), F.lit(None).cast("int"), F.array().cast(TURNS)
        for i, mapping in enumerate(layouts):
            wanted = [k.hash for k in known if k.layout == i]
            if column in of_texts:
                here = F.col(of_texts[column]).isin(wanted)
                own_layout, own_turns = F.when(here, i).otherwise(own_layout), F.when(here, _turns(_in_json(record), mapping)).otherwise(own_turns)
            elif hashes[column] in wanted:
                own_layout, own_turns = F.lit(i), _turns(_in_columns(record), mapping)
        layout, turns = F.when(record.isNotNull(), own_layout).otherwise(layout), F.when(record.isNotNull(), own_turns).otherwise(turns)
    return marked.select("conv_id", layout.alias("layout"), turns.cast(TURNS).alias("turns"))


def _escaped(text: Column, escapes: tuple) -> Column:
    for plain, written in escapes:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _plain(text: Column, escapes: tuple) -> Column:
    for plain, written in reversed(escapes):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, segments): pieces of the training text, each with ``loss``, whether it is trained on."""

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), _escaped(turn["role"], ROLE_ESCAPES), F.lit("\n"))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(_escaped(turn["text"], ESCAPES).alias("text"), (turn["role"] == "assistant").alias("loss")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    return turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """(conv_id, formatted, turns, loss_text), read back from segments alone: the turns by the template's marks, the loss text by the mask."""
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    parts = F.filter(F.split("formatted", END.replace("|", r"\|")), lambda p: p != "")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.struct(_plain(F.replace(head, F.lit(START), F.lit("")), ROLE_ESCAPES).alias("role"),
                        _plain(F.substring(part, F.length(head) + 2, F.length(part)), ESCAPES).alias("text"))

    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _plain(s["text"], ESCAPES))
    return formatted.withColumn("formatted", whole).select("conv_id", "formatted", F.transform(parts, turn).alias("turns"), F.array_join(trained, "").alias("loss_text"))


def chat_digest(chats: DataFrame) -> DataFrame:
    """Sizes and checksums of chats that were read back, one row each."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"))
