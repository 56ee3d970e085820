"""Chat formatting: recognise a record's layout, turn it into turns, render a template.

Corpora arrive in many layouts: a prompt with its completion, an instruction with
an optional input, a list of messages, or one row per turn.  A record's layout is
recognised by a fingerprint: the hash of the nested field paths that hold a value
in that record.  The fingerprint selects a declarative mapping that yields the
record's turns.  Everything is DataFrame expressions, so it runs inside the JVM.

Defined results for odd input: a null text is an empty text, a null role an empty
role; a record whose fingerprint no layout declares has a null ``layout`` and no
turns; fields outside ``fields`` are ignored, whatever their names; an empty
table gives an empty table.  Turns without a turn number come first; turns that share
one, or have none, are ordered by role, then text, and repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN = "struct<role:string,text:string>"

#: Strings that a template or a neighbouring one gives a meaning; texts may not hold them bare.
CONTROL = r"([<\[])({slashes})(/?(?:s>|INST\]))"


@dataclass(frozen=True)
class Layout:
    """A record layout: the field paths it must and may hold, and how its turns are read.

    The table must have the fields of ``nullable``, but a record may leave them null.
    """

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: Callable[[], Column]
    nullable: tuple[str, ...] = ()

    def fingerprints(self) -> list[str]:
        """One fingerprint per set of fields that may be present."""
        free = self.optional + self.nullable
        return [_digest(self.required + extra) for n in range(len(free) + 1) for extra in combinations(free, n)]


def _digest(paths: tuple[str, ...]) -> str:
    return sha256(",".join(sorted(paths)).encode()).hexdigest()


def _turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _pair(prompt: Column, answer: Column) -> Column:
    return F.when(answer.isNull(), F.array(_turn("user", prompt))).otherwise(
        F.array(_turn("user", prompt), _turn("assistant", answer)))


def _shared_names(role: Column) -> Column:
    return F.when(role == "human", F.lit("user")).when(role == "gpt", F.lit("assistant")).otherwise(role)


LAYOUTS = (
    Layout("prompt", ("prompt",), ("completion",), lambda: _pair(F.col("prompt"), F.col("completion"))),
    Layout("instruction", ("instruction",), ("input", "output"), lambda: _pair(
        F.concat_ws("\n\n", F.col("instruction"), F.when(F.col("input") != "", F.col("input"))), F.col("output"))),
    Layout("messages", ("messages.role",), ("messages.content",), lambda: F.transform(
        "messages", lambda m: _turn(m["role"], m["content"]))),
    Layout("conversations", ("conversations.from",), ("conversations.value",), lambda: F.transform(
        "conversations", lambda m: _turn(_shared_names(m["from"]), m["value"]))),
    Layout("turn rows", (), ("role", "text"), lambda: F.array(_turn(F.col("role"), F.col("text"))), nullable=("turn",)),
)


def _holds(name: str) -> Callable[[Column], Column]:
    return lambda item: item[name].isNotNull()


def present_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, Column]]:
    """Every nested field path of ``schema`` with a test of whether a record holds a value there."""
    found = []
    for field in schema.fields:
        path, column = f"{prefix}{field.name}", F.col(f"{prefix}`{field.name}`")
        if isinstance(field.dataType, T.StructType):
            found += present_paths(field.dataType, f"{path}.")
        elif isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            found += [(f"{path}.{inner}", F.coalesce(F.exists(column, _holds(inner)), F.lit(False))) for inner in field.dataType.elementType.names]
        else:
            found.append((path, column.isNotNull()))
    return sorted(found, key=lambda item: item[0])


def fingerprint(schema: T.StructType) -> Column:
    """Hash of the nested field paths that hold a value in a record."""
    return F.sha2(F.concat_ws(",", *(F.when(there, F.lit(path)) for path, there in present_paths(schema))), 256)


def to_turns(records: DataFrame, fields: list[str], layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns``, an array of (role, text), to records of any known layout.

    ``fields`` names the columns that carry the conversation; others are kept but not looked
    at, and ones named like the result are replaced.
    """
    schema = T.StructType([records.schema[name] for name in fields])
    held = {path for path, _ in present_paths(schema)}
    known = [layout for layout in layouts if {*layout.required, *layout.nullable} <= held]
    source = records
    for name in {path.partition(".")[0] for layout in known for path in layout.optional}:
        if name not in records.columns:
            source = source.withColumn(name, F.lit(None).cast("string"))
    marked = source.withColumn("_fingerprint", fingerprint(schema))
    layout, turns = F.lit(None).cast("string"), F.array().cast(f"array<{TURN}>")
    for item in known:
        hit = F.col("_fingerprint").isin(item.fingerprints())
        layout = F.when(hit, F.lit(item.name)).otherwise(layout)
        turns = F.when(hit, item.turns().cast(f"array<{TURN}>")).otherwise(turns)
    kept = [c for c in records.columns if c not in ("layout", "turns")]
    return marked.select(*kept, layout.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    r"""Put a backslash into each control string, so that ``</s>`` becomes ``<\/s>``.

    One that already holds backslashes gets one more, which makes the step reversible.
    """
    return F.regexp_replace(text, CONTROL.format(slashes=r"\\*"), r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, CONTROL.format(slashes=r"\\*").replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def one_line(role: Column) -> Column:
    """Write line breaks in a role as ``%0A`` and percent signs as ``%25``, since the first line break ends the role."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def as_written(role: Column) -> Column:
    """Undo :func:`one_line`."""
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(turns: DataFrame, key: str, order: str, trained_role: str = "assistant") -> DataFrame:
    r"""Render each conversation as one text and mark what a model is trained on.

    ``turns`` has columns ``key``, ``order`` and ``turns``.  A turn is rendered as
    ``<s>role\ntext</s>``.  Result: ``key``, ``formatted`` and ``loss_spans``, the
    (start, length) in code points of each text of ``trained_role``, in order.
    """
    rows = turns.select(key, order, F.posexplode("turns").alias("_at", "_turn"))
    role = escape(one_line(F.col("_turn.role")))
    text = escape(F.col("_turn.text"))
    rows = rows.select(key, order, "_at", F.col("_turn.role").alias("_role"), F.concat(F.lit("<s>"), role, F.lit("\n")).alias("_head"), text.alias("_text"))
    rows = rows.withColumn("_chars", F.length("_head") + F.length("_text") + F.lit(4))
    within = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first(), "_at", "_head", "_text").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_end", F.sum("_chars").over(within)).withColumn("_no", F.count(F.lit(1)).over(within))
    parts = F.sort_array(F.collect_list(F.struct(
        "_no", F.concat("_head", "_text", F.lit("</s>")).alias("piece"),
        (F.col("_role") == trained_role).alias("trained"),
        (F.col("_end") - F.length("_text") - 4).alias("start"), F.length("_text").cast("long").alias("length"))))
    return rows.groupBy(key).agg(parts.alias("_parts")).select(
        key, F.array_join(F.col("_parts.piece"), "").alias("formatted"),
        F.transform(F.filter("_parts", lambda p: p["trained"]),
                    lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation."""
    pieces = F.filter(F.split(formatted, "</s>"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        as_written(unescape(F.substring_index(F.substr(piece, F.lit(4)), "\n", 1))).alias("role"),
        unescape(F.substr(piece, F.locate("\n", piece) + 1)).alias("text")))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(
        F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")
