"""Phrases whose words occur together more often than apart.

Counting every phrase as text would move many times the corpus, so phrases
are mined shard by shard first.  A phrase with ``support`` occurrences
overall must reach its proportional part of them in some shard; every shard
reports the phrases that do, as 48-bit fingerprints.  Their union is kept as
a table of bits of fixed size, small enough for every task.  A second scan
then counts all phrases that the table lets through, as text, so the counts
are exact and chance hits of the table only cost time.

With 30 shards or more a single occurrence is a shard's part of 30, and the
union sums the reported counts instead of trusting each shard's choice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwatch.llm.storage import kept, table
from postwatch.llm.text_batches import Words, mix, slices, words

SHARD_BYTES = 4 << 20  # text of one shard
BUCKET_BYTES = 8 << 20  # text whose phrases are united in one task
TABLE_BITS = 26
UNDETERMINED = "und"

_SPACES = b" \t"
_BREAKS = b".,;:!?\n\v\f\r"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORDS = bytes(32 if c in _SPACES + _BREAKS else c for c in _LOWER)
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_KEY_BITS = 48


class Phrases(NamedTuple):
    """Phrases of one size: number of the first word, and fingerprint."""

    size: int
    first: np.ndarray
    mark: np.ndarray


def _phrases(w: Words, langs: list[str], longest: int) -> Iterator[Phrases]:
    """Phrases of 1 to ``longest`` words that no break or text end divides."""
    n = len(w.mark)
    text = np.repeat(np.arange(len(langs)), np.diff(w.first))
    breaks = np.cumsum(_IS_BREAK[np.frombuffer(w.data, np.uint8)])
    piece = text + (breaks[w.start] if n else 0)
    name = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(langs)}
    mark = w.mark ^ np.array([name[x] for x in langs], np.uint64)[text] if n else w.mark
    for size in range(1, longest + 1):
        whole = np.flatnonzero(piece[size - 1 :] == piece[: n - size + 1]) if size <= n else np.zeros(0, np.int64)
        yield Phrases(size, whole, mark[whole])
        mark = mix(mark[:-1] * _STEP + w.mark[size:]) if size < n else mark[:0]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    for batch in batches:
        at = 0
        for part in slices(batch["text"], SHARD_BYTES):
            langs = batch["lang"].slice(at, len(part)).to_pylist()
            at += len(part)
            yield words(part, _WORDS), langs


def _mined(support: int, spare: float, longest: int, bucket_bits: int):
    """Turns texts into each shard's frequent phrases, packed by bucket.

    A shard may keep back ``spare`` occurrences of a phrase for each byte."""
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w, langs in _shards(batches):
            keys = np.sort(np.concatenate([p.mark for p in _phrases(w, langs, longest)]) >> np.uint64(64 - _KEY_BITS))
            new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            count = np.diff(np.append(new, len(keys)))
            enough = count > int(spare * (w.text_start[-1] - len(langs)))
            keys, count = keys[new][enough], np.minimum(count[enough], support).astype(np.uint8)
            bucket = (keys >> np.uint64(_KEY_BITS - bucket_bits)).astype(np.int32)
            edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
            rows = [(int(bucket[a]), b - a, _packed(keys[a:b], count[a:b])) for a, b in zip(edges, edges[1:])]
            if rows:
                bucket, sizes, packed = zip(*rows)
                yield pa.record_batch([pa.array(bucket, pa.int32()), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())],
                                      names=["bucket", "size", "phrases"])

    return mine


def _packed(keys: np.ndarray, count: np.ndarray) -> bytes:
    """Rising keys as gaps, byte by byte, and their counts."""
    gaps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return pa.compress(gaps.tobytes() + count.tobytes(), "zstd", asbytes=True)


def _unpacked(size: int, packed: bytes) -> np.ndarray:
    """Keys with their counts in the lowest byte."""
    raw = np.frombuffer(pa.decompress(packed, 9 * size, "zstd", asbytes=True), np.uint8).reshape(9, size)
    return np.cumsum(np.ascontiguousarray(raw[:8].T).view(np.uint64).ravel()) << np.uint64(8) | raw[8]


def _united(least: int, bucket_bits: int):
    """Turns a bucket's reports into its part of the table of bits."""
    def unite(bucket: pa.Table) -> pa.Table:
        found = np.concatenate([_unpacked(*x) for x in zip(bucket["size"].to_pylist(), bucket["phrases"].to_pylist())])
        found.sort()
        keys = found >> np.uint64(8)
        new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys = keys[new][np.add.reduceat(found & np.uint64(255), new) >= least]
        bits = np.zeros(1 << (TABLE_BITS - bucket_bits), np.uint8)
        bits[keys >> np.uint64(_KEY_BITS - TABLE_BITS) & np.uint64(len(bits) - 1)] = 1
        return pa.table({"bucket": bucket["bucket"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    return unite


def candidates(docs: DataFrame, support: int, longest: int) -> bytes:
    """The table of bits of all phrases that may occur ``support`` times."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(TABLE_BITS - 3, (total // BUCKET_BYTES).bit_length())
    # Where a shard's part is below one occurrence, all are reported and add up to the count.
    # Else shards keep back at most support - 1 occurrences between them.
    least, spare = (support, 0.0) if total > (support - 1) * SHARD_BYTES else (1, (support - 1) / max(total, 1) * (1 - 1e-9))
    parts = (docs.mapInArrow(_mined(support, spare, longest, bucket_bits), "bucket int, size int, phrases binary")
             .groupBy("bucket").applyInArrow(_united(least, bucket_bits), "bucket int, bits binary"))
    width, bits = 1 << (TABLE_BITS - bucket_bits - 3), bytearray(1 << (TABLE_BITS - 3))
    for row in parts.toLocalIterator():
        bits[row["bucket"] * width : (row["bucket"] + 1) * width] = row["bits"]
    return bytes(bits)


def _counted(bits: bytes, longest: int):
    """Turns texts into (lang, size, phrase, count) for phrases in the table;
    size 0 counts all words of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = np.frombuffer(bits, np.uint8)
        for w, langs in _shards(batches):
            code = pa.array(langs).dictionary_encode()
            text, names = np.repeat(code.indices.to_numpy(), np.diff(w.first)), code.dictionary
            each = np.bincount(text, minlength=len(names))
            yield _rows(names, 0, pa.array([""] * len(names)), each)
            lower = w.data.translate(_LOWER)
            for size, first, mark in _phrases(w, langs, longest):
                slot = mark >> np.uint64(64 - TABLE_BITS)
                here = listed[slot >> np.uint64(3)] >> (np.uint8(7) - (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                _, at, each = np.unique(mark[here], return_index=True, return_counts=True)
                first = first[here][at]
                texts = [lower[a:b] for a, b in zip(w.start[first].tolist(), w.end[first + size - 1].tolist())]
                spaced = pc.replace_substring_regex(pa.array(texts, pa.binary()).cast(pa.string()), "[ \t]+", " ")
                yield _rows(names.take(pa.array(text[first])), size, spaced, each)

    return count


def _rows(lang: pa.Array, size: int, phrase: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([lang, pa.array(np.full(len(count), size, np.int32)), phrase, pa.array(count.astype(np.int64))],
                           names=["lang", "size", "phrase", "f"])


def phrase_counts(docs: DataFrame, support: int = 30, longest: int = 4) -> DataFrame:
    """(lang, size, phrase, f): exact counts of all phrases of up to
    ``longest`` words that occur ``support`` times in their language.

    Texts are lower-cased in ASCII; punctuation and line ends divide them.
    Null texts are empty, a null lang is ``und``.  The row of size 0 counts
    all words of a language.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    bits = candidates(docs, support, longest)
    return (docs.mapInArrow(_counted(bits, longest), "lang string, size int, phrase string, f bigint")
            .groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= support) | (F.col("size") == 0)))


def _parts(first: F.Column, last: F.Column) -> F.Column:
    """The words from number ``first`` to ``last`` (from 1) as one phrase."""
    return F.array_join(F.slice("words", first, last - first + 1), " ")


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases.

    A phrase of 2 or more words with ``a`` occurrences is cut in two where
    2,000,000 a / (l + r) is least, l and r being the counts of its parts.
    Phrases inside a longer one that has ``covered`` per cent of their
    occurrences are left out.  Ties go to the more frequent phrase, then to
    the first in byte order.
    """
    counts = kept(phrase_counts(docs, support, longest))
    found = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    known = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("f").alias("times"))
    cuts = found.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"), "size")
    scored = (cuts.withColumn("part", _parts(F.lit(1), F.col("cut"))).join(known.withColumnRenamed("times", "l"), ["lang", "part"])
              .withColumn("part", _parts(F.col("cut") + 1, F.col("size"))).join(known.withColumnRenamed("times", "r"), ["lang", "part"])
              .withColumn("score", F.expr("cast(a as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + r)"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*"))
    inside = (found.where("size > 2")
              .select("lang", "f", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("width"))
              .select("lang", "f", "words", "width", F.explode(F.expr("sequence(1, size - width + 1)")).alias("first"))
              .groupBy("lang", _parts(F.col("first"), F.col("first") + F.col("width") - 1).alias("phrase")).agg(F.max("f").alias("longer")))
    left = (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.coalesce(F.expr("100 * cast(longer as decimal(19,0)) < cast(a as decimal(19,0)) * " + str(covered)), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    words_of = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return (left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(words_of, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(table(spark, folder, "documents"))
