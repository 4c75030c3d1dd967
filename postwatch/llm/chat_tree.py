"""Conversations as a prefix tree, each shared beginning written once.

Conversations are sorted by their turns, which is a depth-first walk of the
tree of all beginnings.  Each one adds to the output what no earlier one
has written: a branch.  A branch's place in the output, the position of its
first character in its conversation and the stretches of earlier branches
that it continues are enough to train on it as if the whole conversation
stood before it: a character may attend to those stretches and to its own
branch up to itself.

A turn is written as ``### role: text</turn>`` and a newline.  Backslashes
and control strings inside a text or role are escaped by a backslash, so the
output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwatch.llm.storage import kept, stored
from postwatch.operators.common import ordered_index

TRAINED_ROLE = "assistant"
_CONTROL = re.compile(r"\\|###|: |</turn>")
_TURN = re.compile(r"### ((?:\\.|[^\\:]|:(?! ))*): ((?:\\.|[^\\<]|<(?!/turn>))*)</turn>\n", re.S)
_GROUP = 4096  # branches whose lengths are added up together

_TURNS = "array<struct<turn:bigint,role:string,text:string>>"
_WRITTEN = "struct<text:string,keys:array<binary>,ends:array<bigint>>"


def escape(text: str) -> str:
    """``text`` with a backslash before every backslash and control string."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turn(role: str | None, text: str | None) -> str:
    """One turn; a null role or text counts as empty."""
    return f"### {escape(role or '')}: {escape(text or '')}</turn>\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in formatted text."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def _written(column: pa.Array) -> pa.Array:
    """Each conversation's text, a key for every beginning, and where it ends."""
    rows = []
    for turns in column.to_pylist():
        key, parts, keys, ends, end = b"", [], [], [], 0
        for turn in turns:
            parts.append(format_turn(turn["role"], turn["text"]))
            key = hashlib.blake2b(key + parts[-1].encode(), digest_size=16).digest()
            end += len(parts[-1])
            keys.append(key)
            ends.append(end)
        rows.append({"text": "".join(parts), "keys": keys, "ends": ends})
    return pa.array(rows, pa.struct([("text", pa.string()), ("keys", pa.list_(pa.binary())), ("ends", pa.list_(pa.int64()))]))


def write_conversation(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        parts = [_written(column.slice(k, 256)) for k in range(0, len(column), 256)]
        yield pa.concat_arrays(parts) if parts else _written(column)


def _offsets(branches: DataFrame) -> DataFrame:
    """Add ``start``: the lengths of all branches of lower rank added up."""
    group = F.floor(F.col("rank") / _GROUP)
    sums = (branches.groupBy(group.alias("group")).agg(F.sum("length").alias("all"))
            .select("group", (F.sum("all").over(Window.orderBy("group")) - F.col("all")).alias("before")))
    own = F.sum("length").over(Window.partitionBy("group").orderBy("rank")) - F.col("length")
    return (branches.withColumn("group", group).withColumn("own", own).join(sums, "group")
            .withColumn("start", F.col("before") + F.col("own")).drop("group", "before", "own"))


def pack_conversations(turns: DataFrame) -> DataFrame:
    """One branch per conversation: conv_id, start, position, text, sees.

    ``start`` is the branch's place in the whole output, which is the texts
    of all branches by ``start``; ``position`` is the position id of its
    first character; ``sees`` lists the output's stretches (start, end) that
    stand before it in its conversation, in order.  A conversation that
    another one begins with, or repeats, has an empty text.

    Rows of a conversation are ordered by turn, then role and text; null
    turns come first, null roles and texts are empty, repeated rows are
    turns of their own.  Turns without a conv_id form one conversation.
    Other columns do not matter.
    """
    row = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    written = stored(turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).cast(_TURNS).alias("turns"))
                     .select("conv_id", F.arrow_udf(write_conversation, _WRITTEN)("turns").alias("w")).select("conv_id", "w.*"), "conversations")
    ranked = kept(ordered_index(written.select("conv_id", "keys", "ends"), [F.col("keys"), F.col("conv_id")], "rank", 0, "long"))
    paths = ranked.select("rank", F.posexplode("keys").alias("depth", "key"), "ends").select(
        "rank", "key", (F.expr("ends[depth] - if(depth = 0, 0, ends[greatest(depth - 1, 0)])")).alias("length"))
    owners = paths.groupBy("key").agg(F.min("rank").alias("owner"))
    pieces = kept(paths.join(owners, "key").groupBy("rank", "owner").agg(F.sum("length").alias("length")))
    lengths = ranked.select("rank").join(pieces.where("rank = owner").select("rank", "length"), "rank", "left")
    branches = kept(_offsets(lengths.fillna(0, ["length"])))
    seen = (pieces.where("rank <> owner").join(branches.select(F.col("rank").alias("owner"), "start"), "owner")
            .groupBy("rank").agg(F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("sees"),
                                 F.sum("length").alias("position")))
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")
    return (ranked.select("conv_id", "rank").join(branches.select("rank", "start"), "rank").join(seen, "rank", "left")
            .join(written.select(F.col("conv_id").alias("written_id"), "text"), F.col("written_id").eqNullSafe(F.col("conv_id")))
            .select("conv_id", "start", F.coalesce("position", F.lit(0)).alias("position"),
                    F.expr("substring(text, cast(coalesce(position, 0) + 1 as int))").alias("text"),
                    F.coalesce("sees", none).alias("sees")))


def unpack_conversations(branches: DataFrame) -> DataFrame:
    """(conv_id, formatted): every conversation put together from the output."""
    source = branches.where("text <> ''").select(F.col("start").alias("at"), F.col("text").alias("written"))
    earlier = (branches.select("conv_id", F.explode("sees").alias("s")).join(source, F.col("s.start") == F.col("at"))
               .select("conv_id", "at", F.expr("substring(written, 1, cast(s.end - s.start as int))").alias("part")))
    parts = earlier.union(branches.select("conv_id", F.lit(2**62).alias("at"), "text"))
    return (parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "part"))).alias("parts"))
            .select("conv_id", F.array_join("parts.part", "").alias("formatted")))


_DIGEST = "struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>"


def _digest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        rows = []
        for formatted in column.to_pylist():
            turns = read_turns(formatted)
            trained = "".join(text for role, text in turns if role == TRAINED_ROLE)
            rows.append({"n_turns": len(turns), "formatted_chars": len(formatted), "loss_chars": len(trained),
                         "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         "loss_sha256": hashlib.sha256(trained.encode()).hexdigest()})
        yield pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Pack conversations, read them back and digest what was read.

    The loss mask covers the texts of assistant turns and nothing else.
    """
    branches = stored(pack_conversations(turns), "packed")
    return (unpack_conversations(branches).select("conv_id", F.arrow_udf(_digest, _DIGEST)("formatted").alias("d")).select("conv_id", "d.*"))
