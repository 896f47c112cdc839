r"""Chat formatting for heterogeneous conversation records.

Records arrive as VARIANT payloads of any layout.  The nested field paths of a payload
are hashed, the hash selects a declarative mapping, and the mapping yields canonical
turns of a role and a text.  Turns are then written with the marks

    <|im_start|>role<|im_sep|>text<|im_end|>

Control strings inside roles and texts get a backslash after their first character and
backslashes are doubled, so no text can forge a mark and reading back restores it.

A conversation is written as ordered segments, one per turn; joined in order they are
the formatted conversation.  Its length is therefore not bound by the memory of a task.
Further fields beside those of a layout, such as an id or a name, are ignored: a payload whose
hash is unknown takes the first mapping, in the order of the list, whose fields it has.

Null roles and texts count as empty.  Payloads without a mapping give no turns, among them null
payloads and empty lists of turns; ``unmapped_records`` returns them and ``layout_report`` counts
them.  Repeated records give repeated turns, an empty table gives none, and other columns are
ignored.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: First characters of control strings and the rest that makes them one.
CONTROL = [("<", "|"), ("<", "s>"), ("<", "/s>"), ("[", "INST]"), ("[", "/INST]"), ("<", "<SYS>>"), ("<", "</SYS>>")]


@dataclass(frozen=True)
class Layout:
    """Field paths of a record layout and the SQL that maps it to an array of turns.

    ``paths`` is the schema text of the payload without value types, ``needs`` the fields that
    a payload with further fields must have.
    """

    name: str
    paths: str
    turns: str
    needs: tuple[str, ...]


def _get(path: str) -> str:
    return f"try_variant_get(payload, '$.{path}', 'string')"


def _pair(*parts: tuple[str, str]) -> str:
    return "array(" + ", ".join(f"struct('{role}' AS role, {text} AS text)" for role, text in parts) + ")"


def _listed(field: str, role: str, text: str) -> str:
    kind = f"array<struct<{role}:string,{text}:string>>"
    return (
        f"transform(try_variant_get(payload, '$.{field}', '{kind}'), "
        f"x -> struct(x.`{role}` AS role, x.`{text}` AS text))"
    )


LAYOUTS = [
    Layout(
        "messages",
        "OBJECT<messages:ARRAY<OBJECT<content,role>>>",
        _listed("messages", "role", "content"),
        ("messages[0].role", "messages[0].content"),
    ),
    Layout(
        "conversations",
        "OBJECT<conversations:ARRAY<OBJECT<from,value>>>",
        _listed("conversations", "from", "value"),
        ("conversations[0].from", "conversations[0].value"),
    ),
    Layout("turn", "OBJECT<role,text>", f"array(struct({_get('role')} AS role, {_get('text')} AS text))", ("role", "text")),
    Layout(
        "message",
        "OBJECT<content,role>",
        f"array(struct({_get('role')} AS role, {_get('content')} AS text))",
        ("role", "content"),
    ),
    Layout(
        "prompt",
        "OBJECT<completion,prompt>",
        _pair(("user", _get("prompt")), ("assistant", _get("completion"))),
        ("prompt", "completion"),
    ),
    Layout(
        "question",
        "OBJECT<answer,question>",
        _pair(("user", _get("question")), ("assistant", _get("answer"))),
        ("question", "answer"),
    ),
    Layout(
        "instruction with input",
        "OBJECT<input,instruction,output>",
        _pair(
            ("user", f"concat_ws('\\n\\n', {_get('instruction')}, nullif({_get('input')}, ''))"),
            ("assistant", _get("output")),
        ),
        ("instruction", "input", "output"),
    ),
    Layout(
        "instruction",
        "OBJECT<instruction,output>",
        _pair(("user", _get("instruction")), ("assistant", _get("output"))),
        ("instruction", "output"),
    ),
]
#: Other names of the three usual roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def layout_fingerprint(payload: Column) -> Column:
    """Hash of the nested field paths of a VARIANT value, whatever the value types are."""
    return F.xxhash64(_paths(payload))


def _paths(payload: Column) -> Column:
    return F.regexp_replace(F.schema_of_variant(payload), r":? ?\b(?!OBJECT|ARRAY)[A-Z]+(\(\d+,\d+\))?(?=[,>])|(?<=[,:]) ", "")


def _mapping(payload: Column, layouts: list[Layout]) -> Column:
    """Place in ``layouts`` of the payload's mapping, or null."""
    place = F.lit(None).cast("int")
    for i, x in reversed(list(enumerate(layouts))):
        has = [F.try_variant_get(payload, f"$.{field}", "variant").isNotNull() for field in x.needs]
        place = F.when(functools.reduce(Column.__and__, has), i).otherwise(place)
    known = F.create_map(*[part for i, x in enumerate(layouts) for part in (F.xxhash64(F.lit(x.paths)), F.lit(i))])
    return F.coalesce(known[layout_fingerprint(payload)], place)


def canonical_turns(records: DataFrame, id_col: str, order_col: str, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """Turns ``conv, seq, part, role, text`` of records with a VARIANT column ``payload``.

    ``seq`` is the record's place in its conversation, ``part`` the turn's in its record.
    """
    known = records.select(
        F.col(id_col).alias("conv"), F.col(order_col).alias("seq"), "payload", _mapping(F.col("payload"), layouts).alias("layout")
    )
    turns = None
    for i, x in enumerate(layouts):
        hit = F.col("layout") == i
        turns = F.when(hit, F.expr(x.turns)) if turns is None else turns.when(hit, F.expr(x.turns))
    return known.select("conv", "seq", F.posexplode(turns).alias("part", "turn")).select(
        "conv",
        "seq",
        "part",
        F.coalesce("turn.role", F.lit("")).alias("role"),
        F.coalesce("turn.text", F.lit("")).alias("text"),
    )


def usual_roles(turns: DataFrame) -> DataFrame:
    """Rename other spellings of the user and assistant roles."""
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return turns.withColumn("role", F.coalesce(names[F.col("role")], F.col("role")))


def layout_report(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """Records per layout: its field paths, its mapping's name (null: none) and the count."""
    name = F.get(F.array(*[F.lit(x.name) for x in layouts]), _mapping(F.col("payload"), layouts))
    return records.groupBy(_paths(F.col("payload")).alias("paths"), name.alias("layout")).agg(F.count("*").alias("records"))


def unmapped_records(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """The records that no mapping fits, with all their columns."""
    return records.where(_mapping(F.col("payload"), layouts).isNull())


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for head, rest in CONTROL:
        text = F.replace(text, F.lit(head + rest), F.lit(head + "\\" + rest))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Segments ``conv, seq, part, segment, loss_start, loss_length`` of the formatted conversations.

    The loss mask covers the text of the trained role: ``loss_length`` characters from
    ``loss_start`` (0-based) in the segment; other roles have length 0.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEP))
    body = escape(F.col("text"))
    return turns.select(
        "conv",
        "seq",
        "part",
        F.concat(head, body, F.lit(END)).alias("segment"),
        F.length(head).alias("loss_start"),
        F.when(F.col("role") == trained_role, F.length(body)).otherwise(0).alias("loss_length"),
    )


def read_segments(segments: DataFrame) -> DataFrame:
    """Read role, text and the text under the loss mask back from formatted segments."""
    inner = F.expr(f"substring(segment, {len(START) + 1}, length(segment) - {len(START) + len(END)})")
    cut = F.split(inner, SEP.replace("|", r"\|"), 2)
    masked = F.expr("substring(segment, loss_start + 1, loss_length)")
    return segments.select(
        "conv",
        "seq",
        "part",
        unescape(cut[0]).alias("role"),
        unescape(cut[1]).alias("text"),
        unescape(masked).alias("loss_text"),
        F.length("segment").alias("segment_chars"),
    )


def conversation_digests(read: DataFrame) -> DataFrame:
    """Counts and digests per conversation, streamed in turn order without gathering its turns."""
    import hashlib

    import pyarrow as pa

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches):
        now = None  # the conversation being read: id, turns, digests and character counts
        for batch in batches:
            done = []
            for conv, role, text, loss, chars in zip(*(x.to_pylist() for x in batch.columns)):
                if now is None or conv != now[0]:
                    if now:
                        done.append(now)
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(loss)
                now[4].update(loss.encode())
                now[5] += chars
            if done:
                yield table(done)
        if now:
            yield table([now])

    def table(rows):
        rows = [(a, n, h.hexdigest(), c, g.hexdigest(), f) for a, n, h, c, g, f in rows]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    return (
        read.repartition("conv")
        .sortWithinPartitions("conv", "seq", "part", "role", "text")
        .select(F.col("conv").cast("long"), "role", "text", "loss_text", "segment_chars")
        .mapInArrow(
            digest,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
