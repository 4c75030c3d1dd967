"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's set of word runs is hashed once; its sketch is the least k
hashes.  Documents whose sets are at least ``similarity`` alike share most
of their sketches, so they must share one of their rarest retained values.
Inverted lists of those values bring such documents together; the overlap of
two sketches then tells which are worth comparing, and the full sets decide.

Every list names its smallest document as its hub, and lists with one hub
are compared together.  A group that is too large for one task is split
into blocks that all hold the hub.  Nearly all its documents are linked
after that, and only those that are not in the group's largest component are
compared with the other blocks.  Links inside a component are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwatch.llm.storage import components, kept, stored, table
from postwatch.llm.text_batches import BY_SPACE, mix, shingles, slices, words

SKETCH = 64  # retained hashes per document
BLOCK_DOCS = 1024  # documents of a group that are compared in one task
PACK_DOCS = 512  # documents of small groups that are compared together
BLOCK_SHINGLES = 1 << 20  # and their distinct word runs

DEVIATIONS = 7  # below the expected overlap of sketches, see least_overlap

_SIGNATURE = "struct<n:bigint,key:string,sketch:array<bigint>>"


def least_overlap(n: int, similarity: float) -> int:
    """Retained values that a document with ``n`` word runs shares with any
    similar one.

    That is certain for sets that fit into the sketch.  Larger sets get seven
    standard deviations below what is expected: of pairs that are only just
    similar, fewer than one in a billion shares less and is missed."""
    if n <= SKETCH * similarity:
        return int(np.ceil(round(n * similarity, 9)))
    return int(np.ceil(SKETCH * similarity - DEVIATIONS * np.sqrt(SKETCH * similarity * (1 - similarity))))


def signature(size: int):
    """Column function from text to its set's size, key and sketch."""
    def sign(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n", pa.int64()), ("key", pa.string()), ("sketch", pa.list_(pa.int64()))])
        for column in columns:
            sets = (x for part in slices(column) for x in shingles(words(part, BY_SPACE), size))
            yield pa.array([{"n": len(x), "key": f"{len(x)}:{x.sum(dtype=np.uint64):x}:{mix(x).sum(dtype=np.uint64):x}",
                             "sketch": x[:SKETCH].view(np.int64)} for x in sets], kind)

    return F.arrow_udf(sign, _SIGNATURE).asNondeterministic()


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share.

    Values that few sets hold are counted pair by pair, the others by
    products of matrices.
    """
    n, few = len(sets), 8
    both = np.zeros((n, n), np.float32)
    value = np.concatenate(sets)
    order = np.argsort(value, kind="stable")
    owner, value = np.repeat(np.arange(n), [len(x) for x in sets])[order], value[order]
    starts = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1]))) if len(value) else np.zeros(0, np.int64)
    count = np.diff(np.append(starts, len(value)))
    column, each = np.repeat(np.arange(len(starts)), count), np.repeat(count, count)
    rare, rare_column = owner[(each > 1) & (each <= few)], column[(each > 1) & (each <= few)]
    for step in range(1, few):
        same = rare_column[step:] == rare_column[:-step]
        pairs = rare[:-step][same] * n + rare[step:][same]
        both += np.bincount(pairs, minlength=n * n).reshape(n, n)
    both += both.T
    owner, column = owner[each > few], np.cumsum(count > few)[column[each > few]] - 1
    width, last = max(256, (1 << 22) // n), int(column[-1]) + 1 if len(column) else 0
    for first in range(0, last, width):
        a, b = np.searchsorted(column, [first, first + width])
        held = np.zeros((n, min(width, last - first)), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        both += held @ held.T
    return both


def likely(sketches: list[np.ndarray], sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs share so many retained values that they may be similar."""
    enough = np.array([least_overlap(n, similarity) for n in sizes])
    pairs = _shared(sketches) >= np.minimum(enough[:, None], enough[None, :])
    np.fill_diagonal(pairs, False)
    return pairs


def linked(ids: np.ndarray, texts: pd.Series, size: int, similarity: float) -> list[tuple[int, int]]:
    """Links that join all similar texts of a group, one fewer than each
    component has members."""
    sets = [x for part in slices(pa.array(texts, pa.string())) for x in shingles(words(part, BY_SPACE), size)]
    worth = np.flatnonzero(likely([x[:SKETCH] for x in sets], [len(x) for x in sets], similarity).any(axis=1))
    if not len(worth):
        return []
    length = np.array([len(sets[i]) for i in worth])
    common = _shared([sets[i] for i in worth])
    percent = round(similarity * 100)
    alike = 100 * common >= percent * (length[:, None] + length[None, :] - common)
    links, open_ = [], np.ones(len(worth), bool)
    for start in range(len(worth)):
        if open_[start]:
            open_[start], reached = False, [start]
            while reached:
                at = reached.pop()
                near = np.flatnonzero(alike[at] & open_)
                open_[near] = False
                reached.extend(near.tolist())
                links.extend((int(ids[worth[at]]), int(ids[worth[i]])) for i in near)
    return links


def _compared(members: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links (a, b) within each (hub, block, minor) of ``members``."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        links = linked(group["id"].to_numpy(), group["text"], size, similarity)
        return pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])

    return kept(members.join(texts, "id").groupBy("hub", "block", "minor").applyInPandas(compare, "a bigint, b bigint"))


def _packed(small: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Small groups packed together, less documents without a likely partner.

    Most lists join documents by chance.  Comparing sketches, many groups at
    a time, leaves few documents whose full texts have to be read.
    """
    packs = max(1, -(-small.count() // PACK_DOCS))
    halves = F.transform("sketch", lambda x: x.bitwiseAND(0x7FFFFFFF).cast("int"))  # enough to tell 64 values apart
    packed = (small.select("id", F.pmod(F.xxhash64("hub"), F.lit(packs)).alias("hub")).distinct()
              .join(sketches.select("id", "n", halves.alias("sketch")), "id"))

    def promising(group: pd.DataFrame) -> pd.DataFrame:
        pairs = likely([np.asarray(x) for x in group["sketch"]], group["n"].to_numpy(), similarity)
        return group.loc[pairs.any(axis=1), ["id", "hub"]]

    return kept(packed.groupBy("hub").applyInPandas(promising, "id bigint, hub bigint"))


def _members(first: DataFrame, similarity: float) -> DataFrame:
    """(id, n, hub, blocks): each document with the hubs of its rare values."""
    values = first.select("id", "n", F.explode("sketch").alias("value"), F.size("sketch").alias("held"))
    often = values.groupBy("value").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    fits = int(SKETCH * similarity)
    need = F.when(F.col("n") <= fits, F.ceil(F.round(F.col("n") * similarity, 9))).otherwise(least_overlap(SKETCH * 2, similarity))
    by_doc = Window.partitionBy("id")
    rare = (values.join(often, "value")
            .withColumn("place", F.col("held") - F.count(F.lit(1)).over(by_doc) + F.row_number().over(by_doc.orderBy("docs", "value")))
            .where(F.col("place") <= F.col("held") - need + 1).select("id", "n", "value"))
    rare = kept(rare)
    # similar sets differ little in size, which rules out most pairs that share a value by chance
    close = 100 * F.min("n") >= round(similarity * 100) * F.max("n")
    docs = F.count(F.lit(1))
    hubs = rare.groupBy("value").agg(F.min("id").alias("hub"), ((docs > 2) | (docs == 2) & close).alias("worth")).where("worth")
    members = kept(rare.join(hubs.drop("worth"), "value").select("id", "n", "hub").distinct())
    sizes = members.groupBy("hub").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS),
                                                  F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return kept(members.join(sizes, "hub"))


def _block(column: str, blocks: str) -> F.Column:
    return F.pmod(F.xxhash64(column), F.col(blocks)).cast("int")


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Two documents are linked if their sets of runs of ``size`` words have at
    least ``similarity`` of their union in common; ``component_id`` is the
    smallest doc_id that links lead to, and that document is the one kept.
    A text with fewer words is one run; null texts and texts without words
    have none and are linked with nothing.  Other columns do not matter.
    """
    signed = stored(docs.select("doc_id", signature(size)("text").alias("s")).select("doc_id", "s.*"), "signatures")
    same = kept(signed.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("id")))
    first = signed.select(F.col("doc_id").alias("id"), "n", "sketch").join(same.select("id"), "id", "left_semi")
    members = _members(first, similarity)
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("id") == F.col("hub"), everywhere).otherwise(F.array(_block("id", "blocks")))
    large = members.where("blocks > 1")
    tasks = (_packed(members.where("blocks = 1"), first, similarity).select("id", "hub", F.lit(-1).alias("block"))
             .union(large.select("id", "hub", F.explode(blocks).alias("block"))))
    links = _compared(tasks.withColumn("minor", F.lit(0)), texts, size, similarity)
    groups = components(links)
    if not large.isEmpty():
        links = links.union(_compared(_left_over(large, groups), texts, size, similarity))
        groups = components(links)
    found = same.join(groups.withColumnRenamed("node", "id"), "id", "left").select("key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n", "key").join(found, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def _left_over(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks of large groups, each with a part of the documents that are
    not in the group's largest component."""
    known = kept(large.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id")))
    largest = (known.groupBy("hub", "component").count().groupBy("hub")
               .agg(F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("all"))
               .select("hub", F.col("most.component").alias("main"), F.ceil((F.col("all") - F.col("most.count")) / BLOCK_DOCS).cast("int").alias("parts"))
               .where("parts > 0"))
    known = known.join(largest, "hub")
    all_docs = known.select("id", "hub", _block("id", "blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("minor"))
    minor = known.where("component <> main").select("id", "hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), _block("id", "parts").alias("minor"))
    return all_docs.union(minor).distinct()


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents by pairs of words."""
    return near_duplicates(table(spark, folder, "documents"), size=2)
