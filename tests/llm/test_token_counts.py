"""Counts equal those of the tokenizer libraries on whole texts."""

import os

import pytest

from postwatch.llm.token_counts import count_tokens

# Made up for the test: special strings, odd spaces, accents, long runs.
TEXTS = ["a <|endoftext|> b", "", None, "  x  y ", "a b c", "é à 's it's don't", "x × y ÷ z", "1 2 34", "é a ́b",
         "a\n\nb  c", "日本語 テスト", ". 's .̧ q", "a" * 5000, "word " * 3000, "a b", "a b"]


def expected(path, text):
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        return len(SentencePieceProcessor(model_file=path).encode(text or ""))
    from tokenizers import Tokenizer
    return len(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_match_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    rows = count_tokens(docs, path, limit=1000).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [expected(path, t) for t in TEXTS]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in TEXTS]
    assert [r.over_limit for r in rows] == [r.n_tokens > 1000 for r in rows]
    assert count_tokens(docs.limit(0), path).collect() == []
