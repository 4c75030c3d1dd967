"""Passages of whole texts that an earlier document already holds.

Every string of ``length`` bytes is filed in a suffix bucket named after the
8-byte string in it whose scrambled value is least.  Equal strings share
their bucket, and neighbouring strings mostly do too, so they travel together
as one stretch of text.  Each bucket is sorted on its own, as described in
:mod:`postwatch.llm.suffix_blocks`, and gives back the stretches that occur
in a document with a smaller id.  Buckets have a fixed size on average, so
more text means more buckets, not larger ones.  Of equal stretches in one
part of the input only the earliest document's is sent, which keeps a passage
shared by a great many documents small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm.storage import table
from postwatch.llm.suffix_blocks import HEAD, SHORTEST, eights, least_owners, maybe_repeated
from postwatch.llm.text_batches import mix, slices

BUCKET_BYTES = 3 << 20  # text whose strings share a bucket, on average
PART_BYTES = 4 << 20  # text that is cut into stretches at once
NO_ID = (1 << 63) - 1  # rows without an id come last

_STRETCHES = "bucket int, size int, stretches binary"
_FOUND = "owner bigint, mark bigint, first bigint, last bigint"
# One stretch: its document (id and fingerprint of the text), where it starts, how many strings
# start in it, and whether an earlier document is known to hold all of them.
_FIELDS = {"owner": np.int64, "mark": np.int64, "start": np.int64, "count": np.int32, "known": np.int8}


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if width > size else values


def _flat(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of the ranges, one range after the other."""
    ends = np.cumsum(count)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - ends + count, count)


def _packed(stretches: dict[str, np.ndarray], text: np.ndarray) -> tuple[int, bytes]:
    """Stretches as compressed bytes; numbers go as steps, byte by byte, which packs best."""
    planes = [np.diff(v, prepend=0).astype(_FIELDS[k]).view(np.uint8).reshape(len(v), -1).T.tobytes() for k, v in stretches.items()]
    raw = b"".join([np.int64(len(stretches["owner"])).tobytes(), *planes, text.tobytes()])
    return len(raw), pa.Codec("zstd", 3).compress(raw, asbytes=True)


def _unpacked(size: int, packed: bytes) -> tuple[dict[str, np.ndarray], np.ndarray]:
    raw = np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True), np.uint8)
    n, at, fields = int(raw[:8].view(np.int64)[0]), 8, {}
    for name, kind in _FIELDS.items():
        width = np.dtype(kind).itemsize
        fields[name] = np.cumsum(np.ascontiguousarray(raw[at : at + n * width].reshape(width, n).T).view(kind).ravel(), dtype=kind)
        at += n * width
    return fields, raw[at:]


def _cut(owner: np.ndarray, mark: np.ndarray, texts: list[bytes], length: int, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """Stretches of some texts, packed by bucket."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return
    text_start = np.cumsum([0, *map(len, texts)])
    least = _least_ahead(mix(eights(data)[: len(data) - HEAD + 1]), length - HEAD + 1)
    changes = np.flatnonzero(np.diff(least)) + 1
    limits = text_start[1:] - length + 1  # no string starts here or later
    start = np.unique(np.concatenate(([0], changes, text_start[:-1], np.maximum(limits, text_start[:-1]))))
    start = start[start < len(least)]
    count = np.diff(np.append(start, len(least)))
    doc = np.searchsorted(text_start, start, side="right") - 1
    inside = start < limits[doc]
    start, count, doc = start[inside], count[inside], doc[inside]
    if not len(start):
        return
    found = {"owner": owner[doc], "mark": mark[doc], "start": start - text_start[doc], "count": count,
             "known": _held_before(data, start, count + length - 1, owner[doc])}
    bucket = (mix(least[start]) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        mine = order[a:b]
        sent = mine[found["known"][mine] == 0]
        yield int(bucket[mine[0]]), *_packed({k: v[mine] for k, v in found.items()}, data[_flat(start[sent], count[sent] + length - 1)])


def _held_before(data: np.ndarray, start: np.ndarray, whole: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Where the same stretch stands in a document with a smaller id among these."""
    spelled = np.ndarray(len(data) - HEAD + 1, np.uint64, data.data, strides=(1,))
    shape = mix(spelled[start]) + mix(~spelled[start + whole - HEAD]) + whole.astype(np.uint64)
    order = np.argsort(shape)
    same = np.append(np.diff(shape[order]) == 0, False)
    held, groups = np.zeros(len(order), bool), {}
    for at in order[same | np.append(False, same[:-1])].tolist():
        groups.setdefault(data[start[at] : start[at] + whole[at]].tobytes(), []).append(at)
    for group in groups.values():
        held[group] = owner[group] > owner[group].min()
    return held


def _stretches(length: int, buckets: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch["text"], PART_BYTES):
                owner, mark = (batch[k].slice(at, len(part)).to_numpy(zero_copy_only=False) for k in ("owner", "mark"))
                at += len(part)
                rows = list(zip(*_cut(owner, mark, [x or b"" for x in part.cast(pa.binary()).to_pylist()], length, buckets)))
                if rows:
                    yield pa.record_batch([pa.array(rows[0], pa.int32()), pa.array(rows[1], pa.int32()), pa.array(rows[2], pa.binary())],
                                          names=["bucket", "size", "stretches"])

    return cut


def _sorted_bucket(length: int):
    """Turns one bucket into the byte ranges that an earlier document holds."""
    def find(bucket: pa.Table) -> pa.Table:
        parts = [_unpacked(*x) for x in zip(bucket["size"].to_pylist(), bucket["stretches"].to_pylist())]
        s = {k: np.concatenate([p[0][k] for p in parts]) for k in _FIELDS}
        text = np.concatenate([p[1] for p in parts])
        del parts
        whole, sent = s["count"].astype(np.int64) + length - 1, np.flatnonzero(s["known"] == 0)
        begin = np.zeros(len(whole), np.int64)
        begin[sent] = np.cumsum(whole[sent]) - whole[sent]
        if len(sent):
            s["known"][sent] = _held_before(text, begin[sent], whole[sent], s["owner"][sent])
        found = [{k: s[k][s["known"] == 1] for k in _FIELDS}]
        s = {k: v[s["known"] == 0].astype(np.int64) for k, v in (s | {"begin": begin}).items()}
        at = np.cumsum(s["count"]) - s["count"]
        likely = maybe_repeated(text, _flat(s["begin"], s["count"]), length)
        if likely.any():
            kept = np.flatnonzero(np.add.reduceat(likely, at, dtype=np.int64))
            kept = kept[np.argsort(-s["owner"][kept], kind="stable")]
            at, s = at[kept], {k: v[kept] for k, v in s.items()}
            whole = s["count"] + length - 1
            text, begin = text[_flat(s["begin"], whole)], np.cumsum(whole) - whole
            likely = likely[_flat(at, s["count"])]
            places, piece = _flat(begin, s["count"])[likely], np.repeat(np.arange(len(at)), s["count"])[likely]
            hit = np.flatnonzero(least_owners(text, places, s["owner"][piece], length) < s["owner"][piece])
            places, piece = places[hit], piece[hit]
            new = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(piece, prepend=-1) != 0))
            first, of = places[new], piece[new]
            found.append({"owner": s["owner"][of], "mark": s["mark"][of], "start": s["start"][of] + first - begin[of],
                          "count": places[np.append(new[1:], len(places))[: len(new)] - 1] - first + 1})
        s = {k: np.concatenate([x[k] for x in found]) for k in ("owner", "mark", "start", "count")}
        return pa.table({"owner": s["owner"], "mark": s["mark"], "first": s["start"], "last": s["start"] + s["count"] + length - 1})

    return find


_KEPT = "struct<spans:array<struct<first:bigint,last:bigint>>,kept:binary>"


def _squeezed(texts: pa.Array) -> pa.Array:
    """Texts as they travel to their spans."""
    codec = pa.Codec("zstd", 3)
    return pa.array([codec.compress(x.as_buffer(), asbytes=True) if x.is_valid else None for x in texts.cast(pa.binary())], pa.binary())


def _without_spans(sizes: pa.Array, squeezed: pa.Array, spans: pa.Array) -> pa.Array:
    codec, out = pa.Codec("zstd", 3), []
    for size, text, found in zip(sizes.to_pylist(), squeezed.to_pylist(), spans.to_pylist()):
        text, runs = codec.decompress(text, size, asbytes=True) if size else b"", []
        for span in sorted(found or [], key=lambda x: x["first"]):
            if runs and span["first"] <= runs[-1]["last"]:
                runs[-1]["last"] = max(runs[-1]["last"], span["last"])
            else:
                runs.append(dict(span))
        edges = [0, *(x for run in runs for x in (run["first"], run["last"])), len(text)]
        out.append({"spans": runs, "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))})
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    return pa.array(out, pa.struct([("spans", pa.list_(span)), ("kept", pa.binary())]))


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each text less what came before.

    A byte goes if it lies in a string of ``length`` bytes (16 at least) that
    also starts in a document with a smaller doc_id; strings are judged on
    the texts as given and never cross documents.  ``spans`` are the byte
    ranges removed, end exclusive, and ``kept`` the bytes left.  Null texts
    are empty.  Rows that share a doc_id don't affect each other; rows
    without one come after all others.  Other columns do not matter.
    """
    if length < SHORTEST:
        raise ValueError(f"length must be at least {SHORTEST}")
    shared = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    mark = F.lit(0).cast("long") if shared.isEmpty() else F.xxhash64("text")  # tells apart rows that share an id
    size = F.coalesce(F.octet_length("text").cast("long"), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("owner"), mark.alias("mark"), "text", size.alias("n_bytes"))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    stretches = rows.select("owner", "mark", "text").mapInArrow(_stretches(length, total // BUCKET_BYTES + 1), _STRETCHES)
    spans = (stretches.groupBy("bucket").applyInArrow(_sorted_bucket(length), _FOUND)
             .groupBy("owner", "mark").agg(F.collect_list(F.struct("first", "last")).alias("found")))
    squeezed = rows.select("doc_id", "owner", "mark", "n_bytes", F.arrow_udf(_squeezed, "binary")("text").alias("text"))
    cut = F.arrow_udf(_without_spans, _KEPT)
    return (squeezed.join(spans, ["owner", "mark"], "left").select("doc_id", "n_bytes", cut("n_bytes", "text", "found").alias("cut"))
            .select("doc_id", "n_bytes", "cut.spans", "cut.kept"))


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document, as counts and a digest."""
    removed = F.col("n_bytes") - F.octet_length("kept")
    return (without_repeats(table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256")))
