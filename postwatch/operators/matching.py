"""Finding literal terms in text.

All terms become one search pattern, merged by their common beginnings, and
every row is searched once where it is read: no join, no shuffle, and the
same path for one term or thousands.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from collections.abc import Callable
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.operators.common import INLINE_TERMS_LIMIT

WORD = r"[\p{L}\p{N}_]"


def for_each(words: list[str], make: Callable[[Column], Column]) -> Column:
    """Array of ``make(word)`` for each word: one compiled expression a word
    for a short list, one loop over the words for a long one."""
    if len(words) <= INLINE_TERMS_LIMIT:
        return F.array(*[make(F.lit(w)) for w in words])
    return F.transform(F.array(*map(F.lit, words)), make)


def _quoted(text: str) -> str:
    return "".join("\\" + c if c.isascii() and not c.isalnum() and c.isprintable() and c != " " else c for c in text)


def _merged(terms: list[str], end: str) -> str:
    """Pattern for the longest of the sorted ``terms`` that is followed by ``end``."""
    start = commonprefix([terms[0], terms[-1]])
    groups = defaultdict(list)
    for term in terms:
        groups[term[len(start) : len(start) + 1]].append(term[len(start) :])
    ends = [end] if groups.pop("", None) else []
    rest = [_merged(group, end) for group in groups.values()]
    if not rest:
        return _quoted(start) + end
    return f"{_quoted(start)}(?:{'|'.join(rest + ends)})"


def _is_word(char: str) -> bool:
    return char == "_" or unicodedata.category(char)[0] in "LN"


def search_plan(pairs: list[tuple[str, str]], whole_word: bool = False) -> tuple[str, str]:
    """A pattern that finds terms, and as JSON which labels each term brings.

    The pattern finds the longest term at each place.  Shorter terms that it
    begins with stand there too, so each term brings their labels as well.
    """
    labels = defaultdict(set)
    for label, term in pairs:
        labels[term].add(label)
    brings = {}
    for term in labels:
        inside = [term[:n] for n in range(len(term)) if term[:n] in labels and not (whole_word and _is_word(term[n]))]
        brings[term] = sorted(labels[term].union(*(labels[t] for t in inside)))
    before, after = (f"(?<!{WORD})", f"(?!{WORD})") if whole_word else ("", "")
    firsts = "".join(sorted({_quoted(t[:1]) for t in labels})) if "" not in labels else ""
    pattern = before + (f"(?=[{firsts}])" if firsts else "") + f"(?=({_merged(sorted(labels), after)}))"
    return pattern, json.dumps(brings)


_LABELS = """coalesce(array_sort(array_distinct(flatten(transform(array_distinct(regexp_extract_all({text}, {pattern}, 1)),
    term -> element_at(from_json({brings}, 'map<string,array<string>>'), term))))), cast(array() as array<string>))"""


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def labels_sql(text: str, pairs: list[tuple[str, str]], whole_word: bool = False) -> str:
    """SQL for the sorted labels of the (label, term) ``pairs`` whose term
    occurs in the SQL expression ``text``.

    An empty term occurs in every text, a null text holds nothing.
    """
    if not pairs:
        return "cast(array() as array<string>)"
    pattern, brings = search_plan(pairs, whole_word)
    return _LABELS.format(text=text, pattern=_literal(pattern), brings=_literal(brings))


def tag_terms(df: DataFrame, text: Column, terms: DataFrame, label_col: str = "entity",
              term_col: str = "term", out_col: str = "entity",
              whole_word: bool = False, as_array: bool = False) -> DataFrame:
    """Rows of ``df`` with one ``out_col`` per label whose term occurs in ``text``.

    ``terms`` maps labels to substrings; a label with several terms tags a
    row once.  Rows that no term hits are dropped.  With ``whole_word`` a
    hit must not have a letter, digit or underscore right before or after.
    With ``as_array`` every row is kept once and ``out_col`` holds the
    sorted array of its labels (empty when nothing hits).  The terms are a
    parameter table and become part of the plan; rows with a null label or
    term are left out.
    """
    rows = terms.select(F.col(label_col).alias("label"), F.col(term_col).alias("term")).dropna().distinct().collect()
    labels = F.expr(labels_sql("_text", [(r.label, r.term) for r in rows], whole_word))
    return df.withColumn("_text", text).withColumn(out_col, labels if as_array else F.explode(labels)).drop("_text")


def register_tagger(spark: SparkSession, terms: DataFrame, name: str = "tag_line") -> None:
    """Register the SQL table function ``name(line)`` for this session.

    It gives one row per entity in ``terms`` whose term occurs in the
    lower-cased line, as :func:`postwatch.operators.posts.tag` does, and is
    joined to a table's rows with LATERAL.
    """
    rows = terms.select("entity", "term").dropna().distinct().collect()
    labels = labels_sql("lower(line)", [(r.entity, r.term) for r in rows])
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING) RETURNS TABLE (entity STRING) RETURN SELECT explode({labels})")
