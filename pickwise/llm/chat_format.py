"""Turns chat records of many layouts into one training format.

A record's layout is recognised by a hash of its nested field paths, which
selects a declarative mapping to turns of a role and a text. Turns are written
between control strings; texts that hold such strings are escaped so that they
can be read back as they were.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
TRAINED = "assistant"

#: Layouts: the mapping's turns as (role, path to the text), or (path of a list, role field, text field).
#: A role in angle brackets is the name of a field that holds it.
LAYOUTS = {
    ("role", "text"): [("<role>", "text")],
    ("role", "content"): [("<role>", "content")],
    ("prompt", "response"): [("user", "prompt"), ("assistant", "response")],
    ("prompt", "completion"): [("user", "prompt"), ("assistant", "completion")],
    ("instruction", "output"): [("user", "instruction"), ("assistant", "output")],
    ("input", "instruction", "output"): [("user", "instruction", "input"), ("assistant", "output")],
    ("prompt", "response", "system"): [("system", "system"), ("user", "prompt"), ("assistant", "response")],
    ("messages[].content", "messages[].role"): ("messages", "role", "content"),
    ("messages[].content", "messages[].name", "messages[].role"): ("messages", "role", "content"),
    ("messages[]",): ("messages", "role", "content"),  # an empty list: no turns
    ("conversations[].from", "conversations[].value"): ("conversations", "from", "value"),
}
#: Other layouts' names of roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: object, above: str = "") -> set[str]:
    """The paths of a record's fields, with [] for the elements of a list."""
    if isinstance(record, dict):
        return {p for key, value in record.items() for p in field_paths(value, f"{above}.{key}" if above else key)}
    if isinstance(record, list):
        return {p for value in record for p in field_paths(value, f"{above}[]")} or {f"{above}[]"}
    return {above}


def fingerprint(paths: object) -> str:
    """The hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS.items()}


def _said(value: object) -> str:
    """A field as text: null is empty, and what is no string is written as JSON. Half a surrogate pair becomes "?"."""
    text = value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)
    return text.encode(errors="replace").decode()


def record_turns(record: object) -> list[dict[str, str]] | None:
    """The turns of a record of a known layout, else None.

    Null roles and texts become "", and numbers and truth values are written as in JSON.
    """
    mapping = MAPPINGS.get(fingerprint(field_paths(record)))
    if mapping is None:
        return None
    if isinstance(mapping, tuple):
        listed, role, text = mapping
        said = [(_said(x.get(role)), _said(x.get(text))) for x in record[listed]]
        return [{"role": ROLES.get(name, name), "text": own} for name, own in said]
    turns = []
    for role, *fields in mapping:
        role = _said(record[role[1:-1]]) if role[0] == "<" else role
        texts = [_said(record[field]) for field in fields]
        turns.append({"role": role, "text": "\n\n".join(texts if len(texts) == 1 else filter(None, texts))})
    return turns


def canonical_turns(record: Column | str) -> Column:
    """A JSON record as an array of turns (role, text); null if its layout is unknown, it is no object or no JSON."""

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def convert(batch: pa.Array) -> pa.Array:
        def turns(value: str | None) -> list[dict[str, str]] | None:
            try:
                return record_turns(json.loads(value or "null"))
            except (ValueError, LookupError, TypeError, AttributeError, RecursionError):
                return None  # no JSON, or fields that only look like those of a layout

        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([turns(x.as_py()) for x in batch], kind)

    return convert(record)


def escape(text: Column) -> Column:
    """A text in which no control string can begin: "<|" gets a backslash between, "<\\|" a second one, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def format_turn(role: Column | str, text: Column | str) -> Column:
    """A turn as the model reads it. Line breaks in a role become spaces, as the first one ends it."""
    name = F.translate(F.coalesce(F.col(role) if isinstance(role, str) else role, F.lit("")), "\n", " ")
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.concat(F.lit(BEGIN), escape(name), F.lit("\n"), escape(body), F.lit(END + "\n"))


_TURN = re.compile(re.escape(BEGIN) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of formatted turns, unescaped."""
    plain = [re.sub(r"<\\(\\*)\|", r"<\1|", x) for m in _TURN.finditer(formatted) for x in m.groups()]
    return list(zip(plain[::2], plain[1::2]))


def format_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, trained) of a table with a row (conv_id, turn, role, text) per turn.

    ``trained`` marks the turns whose text the loss covers. A null turn number comes first, null
    roles and texts are empty, and rows without a conv_id are left out.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    turns = rows.where("conv_id is not null").select("conv_id", "turn", F.explode(canonical_turns(record)).alias("said"))
    return turns.select(
        "conv_id", "turn", format_turn("said.role", "said.text").alias("formatted"), (F.col("said.role") == TRAINED).alias("trained")
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each conversation holds when its formatted turns are read back.

    Columns: conv_id, n_turns, turns_sha256 (role and text of each turn, each followed by a line
    break), loss_chars and loss_sha256 (the texts under the loss mask), formatted_chars. Turns come
    in order of their number, then of their formatted text. A conversation's turns pass one by one
    through a task, so its length doesn't matter.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, turns, loss, sums, done = None, None, None, [0, 0, 0], []

        def close() -> None:
            if now is not None:
                done.append((now, sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2]))

        def rows() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            done = []
            for conversation, text, trained in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if conversation != now:
                    close()
                    now, turns, loss, sums = conversation, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                sums[2] += len(text)
                for role, said in read_turns(text):
                    sums[0] += 1
                    turns.update(f"{role}\n{said}\n".encode())
                    if trained:
                        sums[1] += len(said)
                        loss.update(said.encode())
            yield rows()
        done = []
        close()
        yield rows()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select(F.col("conv_id").cast("long"), "formatted", "trained").mapInArrow(digest, schema)
