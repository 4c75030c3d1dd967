"""Names mentioned in text, by pattern or by a caller's model.

The default is a Spark built-in: capitalised spans ("Orla Penn"), lower-
cased, in text order with repeats.  A caller may pass any function from
text to a list of names (an NLP model, say); it runs in ``mapInPandas`` on
the executors, batch by batch, so the model is loaded once per task and
never sees the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwatch.functions.text import capitalised_names

NameModel = Callable[[str], list[str]]


def extract_names(df: DataFrame, key: str, text: str = "line",
                  backend: NameModel | None = None) -> DataFrame:
    """(key, pos, name) for each name in ``text``, 0-based in text order."""
    if backend is None:
        return df.select(key, F.posexplode(capitalised_names(text)).alias("pos", "name"))
    key_type = df.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type), T.StructField("names", T.ArrayType(T.StringType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({key: pdf[key],
                                "names": [[n.lower() for n in backend(t)] if t is not None else []
                                          for t in pdf[text]]})
    found = df.select(key, text).mapInPandas(run, schema)
    return found.select(key, F.posexplode("names").alias("pos", "name"))


_LINK = r"(?i)(?:https?|ftp)://[^ \t\r\n]*"
_SENTENCE_END = r"[.?!\n]"
_WORD = r"\p{L}+"


def name_words(texts: DataFrame) -> DataFrame:
    """(word): lower-cased words written as names more often than not.

    Only words inside a sentence tell, since any word may be capitalised at
    its start; counts are partial sums per word.
    """
    inside = F.transform(F.split("text", _SENTENCE_END), lambda s: F.regexp_extract_all(s, F.lit(_WORD), F.lit(0)))
    later = F.flatten(F.transform(inside, lambda words: F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))))
    written = texts.select(F.explode(later).alias("w"))
    as_name = F.count(F.when(F.regexp_like("w", F.lit(r"^\p{Lu}\p{Ll}+$")), 1))
    as_word = F.count(F.when(F.regexp_like("w", F.lit(r"^\p{Ll}+$")), 1))
    return written.groupBy(F.lower("w").alias("word")).agg(as_name.alias("n"), as_word.alias("other")).where("n > other").select("word")


def discover_names(texts: DataFrame) -> DataFrame:
    """(name, mentions, posts): names in any case, in (post_id, part, text).

    A name is a maximal run of name words with one space between them.  The
    words of all texts meet the name words in one join; only those that stay
    are put together again, text by text.
    """
    texts = texts.withColumn("text", F.regexp_replace("text", _LINK, " "))
    # a word keeps the single space that ties it to the next one
    words = (texts.select("post_id", "part", F.posexplode(F.regexp_extract_all("text", F.lit(_WORD + r"(?: (?=\p{L}))?"), F.lit(0))).alias("at", "w"))
                  .select("post_id", "part", "at", F.lower(F.rtrim("w")).alias("word"), F.col("w").endswith(" ").alias("tied")))
    found = words.join(name_words(texts), "word", "left_semi")
    order = Window.partitionBy("post_id", "part").orderBy("at")
    goes_on = (F.lag("at").over(order) == F.col("at") - 1) & F.lag("tied").over(order)
    runs = found.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("new").over(order))
    names = (runs.groupBy("post_id", "part", "run").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
                 .select("post_id", F.array_join("words.word", " ").alias("name")))
    return (names.groupBy("name", "post_id").count().groupBy("name")
                 .agg(F.sum("count").alias("mentions"), F.count(F.lit(1)).alias("posts")))
