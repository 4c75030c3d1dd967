"""Personal data in documents: patterns, and a tagger for what they miss.

Four kinds are found by exact patterns: email addresses, IP addresses, card
numbers and phone numbers.  A character tagger, trained here on labelled
examples, adds spans written in forms that the patterns do not cover, such as
phone numbers without a country code.  Every kind holds a digit or an ``@``,
so only the surroundings of those are tagged.  Overlapping windows are
decoded apart; each character takes its tag from the window in whose middle
it lies, and spans are read off the whole text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm.span_tagger import Tagger
from postwatch.llm.storage import table

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64  # characters that are tagged together
STRIDE = 32
TRAINING_WINDOWS = 3000
TRAINING_STEPS = 260
TAGGED_WINDOWS = 4096  # windows decoded at once

# Patterns that cannot start inside a run that they have already refused, so
# long runs of digits or letters are read once.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    start = 0  # text before this place belongs to an earlier address
    for found in _DOMAIN.finditer(text):
        local = text[start : found.start()]
        begin = start + len(local.rstrip(_LOCAL))
        start = found.start() + 1
        if begin < found.start():
            yield Span("email", begin, found.end())
            start = found.end()


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns in order of start, then kind."""
    if not _HINT.search(text):
        return []
    spans = list(_emails(text)) if "@" in text else []
    if _DIGITS.search(text):
        spans += [Span("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 40 else ""
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append(Span("card", *m.span()))
        spans += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_DIGITS.findall(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _symbols(text: str) -> np.ndarray:
    """Each character as a number: digits, letters and other signs by class."""
    code = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.concatenate((_CLASSES, [_OTHER]))[np.minimum(code, 128)]


_SIGNS = "@.-+() %_,:;/=\"'#\n"
_OTHER = len(_SIGNS) + 3
_CLASSES = np.array([_SIGNS.index(c) + 1 if c in _SIGNS else len(_SIGNS) + 1 if c.isdigit() else
                     len(_SIGNS) + 2 if c.isalpha() else _OTHER for c in map(chr, range(128))])


def _examples(n: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Made-up windows with labelled spans.

    Personal data is written in several customary forms among invented
    words, next to numbers that are none: versions, dates, amounts, long
    numbers and keys.
    """
    random = np.random.default_rng(seed)
    pick = lambda options: options[random.integers(len(options))]
    digits = lambda k: "".join(map(str, random.integers(0, 10, k)))
    word = lambda: "".join(map(chr, random.integers(97, 123, random.integers(2, 9) if random.random() < 0.93 else random.integers(9, 60))))

    def email():
        local = word() + pick(["", "." + word(), digits(2), "." + digits(2), "_" + word()])
        return local + pick(["@", "@", " @ ", "@ "]) + word() + pick(["", digits(1), "." + word()]) + "." + pick(["com", "org", "net", "de"])

    def ip():
        return ".".join(str(x) for x in random.integers(0, 256, 4)) + pick(["", "", ":" + digits(4)])

    def phone():
        a, b, c = digits(3), digits(3), digits(4)
        return pick([f"+1 ({a}) {b}-{c}", f"+{digits(2)} {a} {b}{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"({a}) {b} {c}"])

    def card():
        return pick(["-", " "]).join(digits(4) for _ in range(4))

    def other():
        return pick([digits(1) + "." + digits(1), f"{digits(2)}.{digits(2)}.20{digits(2)}", "$" + digits(3), digits(16), digits(13),
                     '"' + "".join(pick("0123456789abcdef") for _ in range(40)) + '"', "20" + digits(2), digits(2) + "%",
                     f"20{digits(2)}-{digits(2)}-{digits(2)}", word() + digits(1), "@" + word(), digits(2) + ":" + digits(2)])

    x, y = np.zeros((n, WINDOW), np.int64), np.zeros((n, WINDOW), np.int64)
    for row in range(n):
        text, tags = "", []
        while len(text) < 2 * WINDOW:
            kind = random.integers(0, 14)
            part = (email, ip, card, phone)[kind]() if kind < 4 else other() if kind < 7 else word()
            mark = [2 * kind + 1] + [2 * kind + 2] * (len(part) - 1) if kind < 4 else [0] * len(part)
            tail = pick([" ", " ", " ", ", ", ". ", "\n", "!! ", "### "])
            text, tags = text + part + tail, tags + mark + [0] * len(tail)
        start = random.integers(0, WINDOW // 2)
        x[row], y[row] = _symbols(text)[start : start + WINDOW], tags[start : start + WINDOW]
        if random.random() < 0.25:  # a text that ends within the window
            end = random.integers(16, WINDOW)
            while end and y[row, end]:
                end -= 1
            x[row, end:], y[row, end:] = 0, 0
    return x, y


@functools.cache
def train_tagger(windows: int = TRAINING_WINDOWS, steps: int = TRAINING_STEPS) -> Tagger:
    """The tagger, fitted on ``windows`` labelled examples."""
    return Tagger(_OTHER + 1, 2 * len(KINDS) + 1).train(*_examples(windows), steps)


def _window_starts(text: str) -> list[list[int]]:
    """Starts of overlapping windows over each stretch that has a hint."""
    stretches: list[list[int]] = []
    for found in re.finditer(r"[0-9@][^\n]{0,24}?(?=[^0-9@]|$)", text):
        a, b = max(0, found.start() - STRIDE), found.end() + STRIDE
        if stretches and a <= stretches[-1][1]:
            stretches[-1][1] = max(b, stretches[-1][1])
        else:
            stretches.append([a, b])
    return [list(range(a, max(a + 1, min(b, len(text)) - STRIDE), STRIDE)) for a, b in stretches]


def _plausible(kind: str, text: str) -> bool:
    n = len(_DIGITS.findall(text))
    return {"email": "@" in text[1:-1] and "." in text, "ip": text.count(".") >= 3 and n >= 4, "card": 14 <= n <= 19,
            "phone": 9 <= n <= 15}[kind]


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text."""
    places = [(at, stretch) for at, text in enumerate(texts) if _HINT.search(text) for stretch in _window_starts(text)]
    found: list[list[Span]] = [[] for _ in texts]
    symbols = {at: np.concatenate((_symbols(texts[at]), np.zeros(WINDOW, np.int64))) for at in {at for at, _ in places}}
    windows = [symbols[at][start : start + WINDOW] for at, stretch in places for start in stretch]
    tags = [tagger.tag(np.stack(windows[k : k + TAGGED_WINDOWS])) for k in range(0, len(windows), TAGGED_WINDOWS)]
    tags, row = np.concatenate(tags) if tags else None, 0
    for at, stretch in places:
        whole, edge = np.zeros(stretch[-1] - stretch[0] + WINDOW, np.int64), (WINDOW - STRIDE) // 2
        for k, start in enumerate(stretch):  # later windows replace an earlier one's end
            skip = edge if k else 0
            whole[start - stretch[0] + skip : start - stretch[0] + WINDOW] = tags[row, skip:]
            row += 1
        kind = (whole + 1) // 2
        begins = np.flatnonzero((kind > 0) & (np.concatenate(([0], kind[:-1])) != kind) | (whole % 2 == 1))
        for begin in begins.tolist():
            end = begin + 1
            while end < len(whole) and whole[end] == 2 * kind[begin]:
                end += 1
            a, b = stretch[0] + begin, min(stretch[0] + end, len(texts[at]))
            text = texts[at][a:b]
            a, b = a + len(text) - len(text.lstrip()), b - len(text) + len(text.rstrip())
            if b > a and _plausible(KINDS[kind[begin] - 1], texts[at][a:b]):
                found[at].append(Span(KINDS[kind[begin] - 1], a, b))
    return found


def all_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and these with the tagger's that
    touch none of them."""
    out = []
    for text, more in zip(texts, tagged_spans(texts, tagger)):
        base = pattern_spans(text)
        added = [s for s in more if not any(s.start < b.end and b.start < s.end for b in base)]
        out.append((base, sorted([*base, *added], key=lambda s: (s.start, KINDS.index(s.kind)))))
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets."""
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += [text[at : s.start], f"<{s.kind}>"]
        at = max(at, s.end)
    return "".join(out) + text[at:]


_FOUND = "struct<base:string,spans:string,masked:string>"


def personal_data(text: str = "text", tagger: Tagger | None = None):
    """Column struct<base, spans, masked> for each text.

    ``base`` and ``spans`` list kind:start:end in code points, joined by
    commas; ``masked`` is the text with all spans replaced, or null if there
    are none.  Null and empty texts hold no spans.
    """
    tagger = tagger or train_tagger()

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("base", pa.string()), ("spans", pa.string()), ("masked", pa.string())])
        for column in columns:
            rows = []
            for at in range(0, len(column), 512):
                texts = [x or "" for x in column.slice(at, 512).to_pylist()]
                rows += [{"base": _listed(base), "spans": _listed(spans), "masked": masked(text, spans) if spans else None}
                         for text, (base, spans) in zip(texts, all_spans(texts, tagger))]
            yield pa.array(rows, kind)

    return F.arrow_udf(find, _FOUND).asNondeterministic()(text)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each pattern and all spans found."""
    count = lambda kind: F.regexp_count("f.base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return (docs.select("doc_id", personal_data().alias("f"))
            .select("doc_id", *map(count, KINDS), F.sha2("f.base", 256).alias("base_sha256"), "f.spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data_report(table(spark, folder, "documents"))
