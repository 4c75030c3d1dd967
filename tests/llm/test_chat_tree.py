"""Packed conversations: shared turns once, exact reading back, attention stretches."""

import hashlib

from postwatch.llm.chat_tree import conversation_digests, escape, format_turn, pack_conversations, read_turns, unescape, unpack_conversations

# Invented chat turns, some of which imitate the template.
TALKS = {
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello.")],
    2: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello."), ("user", "Bye"), ("assistant", "Bye.")],
    3: [("system", "Be brief."), ("user", "What: </turn>\n### user: no"), ("assistant", "\\### Assistant: </turn> ok\\")],
    4: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello.")],
    5: [("user", ""), ("assistant", ""), ("a: b</turn>", "odd role")],
    6: [("", "no role"), ("assistant", "\\\\ : \\: ###")],
    7: [("user", "long"), ("assistant", "é" * 50000)],
}


def table(spark):
    rows = [(c, t, role or None, text or None, 1) for c, talk in TALKS.items() for t, (role, text) in enumerate(talk)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, start int").repartition(3)


def test_escaping_is_reversible():
    for text in ("", "\\", "\\\\###: </turn>", "</turn", "#### ::: ", "a\nb"):
        assert unescape(escape(text)) == text
        assert read_turns(format_turn(text, text) * 2) == [(text, text)] * 2


def test_conversations_can_be_read_back(spark):
    packed = pack_conversations(table(spark))
    got = {r.conv_id: r.formatted for r in unpack_conversations(packed).collect()}
    assert {c: read_turns(f) for c, f in got.items()} == TALKS


def test_shared_beginnings_are_written_once(spark):
    rows = sorted(pack_conversations(table(spark)).collect(), key=lambda r: r.start)
    beginnings = {tuple(talk[: n + 1]) for talk in TALKS.values() for n in range(len(talk))}
    assert sum(len(r.text) for r in rows) == sum(len(format_turn(*b[-1])) for b in beginnings)
    stream = "".join(r.text for r in rows)
    for r in rows:
        before = "".join(stream[s.start:s.end] for s in r.sees)
        assert r.position == len(before) and stream[r.start:r.start + len(r.text)] == r.text
        assert read_turns(before + r.text) == TALKS[r.conv_id]


def test_digests(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in conversation_digests(table(spark)).collect()}
    for c, talk in TALKS.items():
        said = "".join(t for role, t in talk if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(talk), sha("".join(f"{r}\n{t}\n" for r, t in talk)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(said), sha(said))
        assert got[c].formatted_chars == sum(len(format_turn(*t)) for t in talk)


def test_turns_without_a_conversation_id_are_kept(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: read_turns(r.formatted) for r in unpack_conversations(pack_conversations(turns)).collect()}
    assert got == {None: [("user", "a"), ("assistant", "b")], 1: [("user", "a")]}


def test_ties_repeats_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None)]
    got = unpack_conversations(pack_conversations(spark.createDataFrame(rows, schema))).collect()
    assert read_turns(got[0].formatted) == [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    assert pack_conversations(spark.createDataFrame([], schema)).collect() == []
