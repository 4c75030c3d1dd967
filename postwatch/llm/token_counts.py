"""How many tokens a tokenizer makes of each text, without keeping any token.

Texts are cut before a single space that stands between two visible
characters.  No pre-token of the supported ``.json`` tokenizers reaches over
such a place, so the parts' counts add up to the count of the whole text.
Equal parts are encoded once per batch; the batches handed to the tokenizer
are bounded by bytes, not rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm.storage import table
from postwatch.llm.text_batches import slices

REMEMBERED_PARTS = 1 << 19  # parts whose counts a worker keeps before it starts afresh
ENCODED_BYTES = 1 << 20  # text handed to the tokenizer at once


def _visible_after(data: np.ndarray) -> np.ndarray:
    """Places where an ASCII sign or a Latin letter of two bytes begins."""
    ascii_sign = (data > 0x20) & (data < 0x7F)
    letter = np.zeros(len(data), bool)
    letter[:-1] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return ascii_sign | letter


def _parts(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The texts' parts in order, and how many parts precede each text."""
    raw = b"".join(texts)
    data = np.frombuffer(raw, np.uint8)
    begins = _visible_after(data)
    ends = (data > 0x20) & (data < 0x7F)
    ends[1:] |= begins[:-1] & (data[:-1] == 0xC3)
    cut = np.flatnonzero((data[1:-1] == 0x20) & ends[:-2] & begins[2:]) + 1 if len(data) > 2 else np.zeros(0, np.int64)
    edge = np.cumsum([0, *map(len, texts)])
    offsets = np.union1d(cut, edge).astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
    return parts, np.searchsorted(offsets, edge)


def _by_bytes(texts: list[str]) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > ENCODED_BYTES:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of a text column, long; null counts as an empty text.

    ``.json`` files are read by tokenizers, ``.model`` files by
    sentencepiece.  No begin, end or other special tokens are added; special
    strings inside a text are treated as the library does by default.  The
    file is read here and travels with the function.  A SentencePiece model
    may treat leading space in its own way, so it always gets whole texts.
    """
    with open(tokenizer_file, "rb") as f:
        definition = f.read()
    pieces = tokenizer_file.endswith(".model")

    @F.arrow_udf("bigint")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        if pieces:
            from sentencepiece import SentencePieceProcessor
            model = SentencePieceProcessor(model_proto=definition)
            lengths = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
        else:
            from tokenizers import Tokenizer
            model = Tokenizer.from_str(definition.decode())
            model.no_truncation()
            model.no_padding()
            lengths = lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]
        known: dict[bytes, int] = {}

        def counted(column: pa.Array) -> np.ndarray:
            texts = [x or b"" for x in column.cast(pa.binary()).to_pylist()]
            if pieces:
                return np.array([n for x in _by_bytes([t.decode() for t in texts]) for n in lengths(x)], np.int64)
            parts, first = _parts(texts)
            coded = parts.dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            if len(known) > REMEMBERED_PARTS:
                known.clear()
            new = [x for x in distinct if x not in known]
            sizes = (n for batch in _by_bytes([x.decode() for x in new]) for n in lengths(batch))
            known.update(zip(new, sizes))
            each = np.array([known[x] for x in distinct], np.int64)[coded.indices.to_numpy()]
            total = np.concatenate(([0], np.cumsum(each)))
            return total[first[1:]] - total[first[:-1]]

        for column in columns:
            done = [counted(part) for part in slices(column)]
            yield pa.array(np.concatenate(done) if done else np.zeros(0, np.int64), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Per document its bytes, its tokens, and whether these exceed ``limit``.

    Rows are kept as they come: repeated rows are counted each, a null text
    has 0 bytes and 0 tokens, and other columns do not matter.
    """
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(F.col("text"), tokenizer_file).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents with the lower-casing word tokenizer."""
    return count_tokens(table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
