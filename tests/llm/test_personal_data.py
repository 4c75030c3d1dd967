"""Patterns against their plain forms, and the tagger on unseen examples.

All addresses and numbers here are made up for the test.
"""

import re

import numpy as np
import pytest

from postwatch.llm import personal_data as module
from postwatch.llm.personal_data import KINDS, luhn, masked, pattern_spans, personal_data_report, tagged_spans, train_tagger

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = ["a@b.c@d.e @a.b@c.d x@y", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.004", "4242 4242 4242 4242 and 4242-4242-4242-4242, 1",
         "+1 (017) 555-7713+1 (017) 555-7713", "@@@@a@b.cc", "", "no data", "é mail.é@x-y.example, 4242424242424242", "+1 +12 3456789012 ()"]


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            out += [(kind, *m.span())] if good else []
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


@pytest.mark.parametrize("text", TEXTS)
def test_patterns(text):
    assert [tuple(s) for s in pattern_spans(text)] == plain(text)


def test_long_runs_are_read_once():
    for text in ("9" * 200000, "a" * 200000 + "@x", "1." * 100000, "@" * 100000, "+1" * 100000):
        assert pattern_spans(text) == [] or text.startswith("1.")


def test_tagger_on_unseen_examples():
    x, y = module._examples(400, seed=77)
    tags = train_tagger().tag(x)
    assert (tags == y)[y > 0].mean() > 0.9 and (tags[y == 0] > 0).mean() < 0.04


def test_tagger_adds_other_forms():
    found = tagged_spans(["call (017) 555-7713 now", "x" * 500 + " or 017-555-7713, ok", "on 2026-03-01 at 12:30 for $300", ""], train_tagger())
    assert [[s.kind for s in spans] for spans in found] == [["phone"], ["phone"], [], []]


def test_masking_and_report(spark):
    text = "write to jo@example.com or +1 (017) 555-7713"
    assert masked(text, pattern_spans(text)) == "write to <email> or <phone>"
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (2, None, 0), (3, "7 " * 60000, 0)], "doc_id long, text string, n_ip int")
    rows = sorted(personal_data_report(docs).collect())
    assert [(r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(1, 1, 0, 0, 1), (2, 0, 0, 0, 0), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert rows[0].spans == "email:9:23,phone:27:44" and rows[1].spans == ""
    assert personal_data_report(docs.limit(0)).collect() == []


def test_slope_of_the_tagger():
    """The gradient agrees with small steps in each kind of parameter."""
    from postwatch.llm.span_tagger import Tagger, _crf_gradient
    random = np.random.default_rng(0)
    x, y = random.integers(0, 4, (3, 6)), random.integers(0, 3, (3, 6))
    tagger = Tagger(4, 3)
    tagger.p = {k: v.astype(np.float64) for k, v in tagger.p.items()}

    def loss():
        scores = tagger._states(x)[0].astype(np.float64) @ tagger.p["emit"] + tagger.p["base"]
        move, total = tagger.p["move"], scores[:, 0]
        for t in range(1, 6):
            total = np.log(np.exp(total[:, :, None] + move).sum(1)) + scores[:, t]
        path = scores[np.arange(3)[:, None], np.arange(6), y].sum(1) + move[y[:, :-1], y[:, 1:]].sum(1)
        return (np.log(np.exp(total).sum(1)) - path).mean()

    slope = tagger._gradient(x, y)
    for name, at in (("emit", (3, 1)), ("base", (2,)), ("move", (0, 2)), ("state", (0, 2, 5)), ("state", (1, 3, 50)), ("input", (0, int(x[0, 0]), 9))):
        before = tagger.p[name][at]
        tagger.p[name][at] = before + 1e-2
        up = loss()
        tagger.p[name][at] = before - 1e-2
        down = loss()
        tagger.p[name][at] = before
        assert slope[name][at] == pytest.approx((up - down) / 2e-2, abs=2e-4)
