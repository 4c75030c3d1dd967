"""Benchmark passages inside training documents.

Each task indexes its documents a few megabytes at a time and searches the
index for every window of the benchmark.  Runs of words that cannot hold a
window, because they are too short or hold a word that no benchmark item
has, are left out of the index; that loses no occurrence and keeps the index
small.  The benchmark is read in blocks of bounded size, so neither it nor
the documents have to fit into memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm.phrase_index import PhraseIndex
from postwatch.llm.storage import table
from postwatch.llm.text_batches import BY_PUNCTUATION, slices, words

WINDOW = 10
BLOCK_WORDS = 1 << 20  # benchmark words searched for in one pass over the documents

_FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"


class Windows:
    """Windows of benchmark items by length, over a numbered vocabulary."""

    def __init__(self, items: list[tuple[str, np.ndarray]], size: int):
        self.names = np.array([name for name, _ in items], object)
        self.vocabulary = np.unique(np.concatenate([marks for _, marks in items] or [np.zeros(0, np.uint64)]))
        rows: dict[int, list] = {}
        for at, (_, marks) in enumerate(items):
            number = np.searchsorted(self.vocabulary, marks) + 2
            width = min(size, len(number))
            if width:
                for window in np.lib.stride_tricks.sliding_window_view(number, width):
                    rows.setdefault(width, []).append((at, window))
        self.by_length = {width: (np.array([at for at, _ in found]), np.array([w for _, w in found]))
                          for width, found in rows.items()}


def _blocks(benchmark: DataFrame, size: int) -> Iterator[Windows]:
    """The benchmark's windows in blocks of about ``BLOCK_WORDS`` words."""
    items, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        marks = words(pa.array([row.text], pa.string()), BY_PUNCTUATION).mark
        items.append((row.item_id, marks))
        held += len(marks)
        if held >= BLOCK_WORDS:
            yield Windows(items, size)
            items, held = [], 0
    yield Windows(items, size)


def _runs(number: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """Places of words in runs of at least ``least`` known words of one text."""
    known = number > 0
    begins = known & np.concatenate(([True], ~known[:-1] | (text[1:] != text[:-1])))
    run = np.cumsum(begins)[known] - 1
    return np.flatnonzero(known)[np.bincount(run)[run] >= least] if len(run) else run


def _search(column: pa.Array, windows: Windows) -> list[dict]:
    w = words(column, BY_PUNCTUATION)
    at = np.minimum(np.searchsorted(windows.vocabulary, w.mark), max(0, len(windows.vocabulary) - 1))
    number = np.where(windows.vocabulary[at] == w.mark, at + 2, 0) if len(windows.vocabulary) else np.zeros(len(at), int)
    text = np.repeat(np.arange(len(column)), np.diff(w.first))
    kept = _runs(number, text, min(windows.by_length, default=1))
    found = [{"n_words": int(n), "n_hit": 0, "items": [], "spans": []} for n in np.diff(w.first)]
    if not len(kept):
        return found
    gap = np.concatenate(([0], np.cumsum((np.diff(kept) > 1) | (np.diff(text[kept]) > 0))))
    seq = np.ones(len(kept) + gap[-1], np.int64)  # 1 separates runs
    place = np.zeros(len(seq), np.int64)
    seq[np.arange(len(kept)) + gap], place[np.arange(len(kept)) + gap] = number[kept], kept
    index = PhraseIndex(seq)
    change = np.zeros(len(w.mark) + 1, np.int64)
    items: dict[int, set[int]] = {}
    for width, (item, phrases) in windows.by_length.items():
        which, where = index.find(phrases)
        start = place[where]
        np.add.at(change, start, 1)
        np.add.at(change, start + width, -1)
        for t, i in np.unique(np.stack((text[start], item[which])), axis=1).T.tolist():
            items.setdefault(t, set()).add(i)
    hit = np.cumsum(change[:-1]) > 0
    for t, held in items.items():
        a, b = w.first[t], w.first[t + 1]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], hit[a:b], [False])).astype(np.int8)))
        base = w.text_start[t]
        chars = lambda byte: len(w.data[base:byte].decode())
        found[t] |= {"n_hit": int(hit[a:b].sum()), "items": [x for x in windows.names[sorted(held)] if x is not None],
                     "spans": [{"start": chars(w.start[a + x]), "end": chars(w.end[a + y - 1])}
                               for x, y in edges.reshape(-1, 2)]}
    return found


def _searcher(windows: Windows):
    """The column function that searches whole batches for ``windows``."""
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf(_FOUND)
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([x for part in slices(column) for x in _search(part, windows)], kind)

    return search.asNondeterministic()  # else a filter on the result would search twice


def _joined(spans: list[dict]) -> list[dict]:
    """Overlapping spans as one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def mark_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, name: str = "found") -> DataFrame:
    """Add to each document the benchmark passages in its ``text``.

    A window is ``size`` consecutive words of an item, or the whole item if
    it is shorter.  The new column ``name`` holds n_words, n_hit (words
    inside any occurrence), items (ids of items with occurring windows,
    sorted as strings) and spans (merged stretches to remove, in code
    points).  Null texts and items hold no words, items without an id mark
    words but are not listed, repeated rows are judged each, and all other
    columns stay as they are.
    """
    marked = docs
    passes = []
    for k, windows in enumerate(_blocks(benchmark, size)):
        passes.append(f"_{name}_{k}")
        marked = marked.withColumn(passes[-1], _searcher(windows)("text"))
    if len(passes) == 1:
        return marked.withColumn(name, F.col(passes[0]).withField("items", F.array_sort(F.array_distinct(f"{passes[0]}.items")))).drop(*passes)

    @F.udf(_FOUND)
    def merged(text, *found):
        spans = _joined([s.asDict() for f in found for s in f.spans])
        hit = sum(len(words(pa.array([(text or "")[s["start"]:s["end"]]]), BY_PUNCTUATION).mark) for s in spans)
        return found[0].n_words, hit, sorted({i for f in found for i in f["items"]}), [(s["start"], s["end"]) for s in spans]

    return marked.withColumn(name, merged("text", *passes)).drop(*passes)


def without_passages(text: str = "text", spans: str = "found.spans") -> F.Column:
    """``text`` less the given spans, each of which leaves one space."""
    return F.expr(f"""array_join(transform(sequence(0, size({spans})), i -> substring({text},
        if(i = 0, 0, {spans}[greatest(i - 1, 0)].end) + 1,
        if(i = size({spans}), length({text}), {spans}[least(i, size({spans}) - 1)].start)
            - if(i = 0, 0, {spans}[greatest(i - 1, 0)].end))), ' ')""")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its words, those inside benchmark windows, and a digest of the items."""
    return (mark_contamination(docs.select("doc_id", "text"), benchmark)
            .select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                    (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
