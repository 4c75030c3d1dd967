"""Terms found in text, for short and long lists, against plain Python."""

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from postwatch.operators.matching import tag_terms

ODD_TERMS = ["", "a", "ab", "abc", "b c", ".", "\\E", "$x", "[a-c]", "^", "-", "é", "猫", "😀", "a\nb", "new", "new york", "_"]
TEXTS = ["", "a", "abcab", "new york", "newyork new_york", "x.y $x [a-c] ^ - \\E", "é猫😀", "a\nb", "none", None, "b  c", " new ", "ab c"]


def word(char):
    return char == "_" or unicodedata.category(char)[0] in "LN"


def occurs(term, text, whole):
    places = [i for i in range(len(text) - len(term) + 1) if text.startswith(term, i)]
    if not whole:
        return bool(places)
    return any(not (i and word(text[i - 1])) and not (text[i + len(term) :][:1] and word(text[i + len(term)])) for i in places)


@pytest.mark.parametrize("whole", [False, True])
@pytest.mark.parametrize("count", [1, 64, 65, 5000])
def test_lists_of_any_length_agree_with_python(spark, count, whole):
    r = random.Random(count)
    made_up = ["".join(r.choice("abcde _") for _ in range(r.randrange(1, 9))) for _ in range(count)]
    terms = [(f"L{i % 700}", t) for i, t in enumerate((ODD_TERMS + made_up)[:count] if count > 1 else ["ab"])]
    texts = TEXTS + ["".join(r.choice("abcde _.") for _ in range(40)) for _ in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    table = spark.createDataFrame(terms + [("L1", None), (None, "a")], "entity string, term string")
    found = {x.id: x.entity for x in tag_terms(rows, F.col("t"), table, whole_word=whole, as_array=True).collect()}
    for i, text in enumerate(texts):
        assert found[i] == sorted({label for label, t in terms if text is not None and occurs(t, text, whole)}), (text,)


def test_tagging_moves_no_rows(spark):
    rows = spark.createDataFrame([(1, "ab")], "id long, t string")
    table = spark.createDataFrame([(f"L{i}", f"term {i}") for i in range(500)], "entity string, term string")
    plan = tag_terms(rows, F.col("t"), table)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_no_terms(spark):
    rows = spark.createDataFrame([(1, "ab")], "id long, t string")
    none = spark.createDataFrame([], "entity string, term string")
    assert tag_terms(rows, F.col("t"), none).collect() == []
    assert tag_terms(rows, F.col("t"), none, as_array=True).collect()[0].entity == []
