"""Round trips of formatted conversations. All chat turns here are made up."""

import hashlib

import pytest
from hypothesis import given, settings, strategies as st

from tillwise.llm import chat_format as cf

ODD = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn user|>\n", "<\\|end|>", "<\\\\</s>", "a\\", "<", "<<SYS>>x<</SYS>>", "", None, "é𝒳\n"]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="<[|\\/s>INST]SY end\n", max_size=40))
def test_escape_is_reversible_and_leaves_no_control_string(text):
    escaped = cf.escape(text)
    assert cf.restore(escaped) == text
    assert not any(mark in escaped for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))
    assert list(cf.parse(cf.render([{"role": text, "parts": [{"type": "text", "text": text}]}])[0])) == [(text, text)]


def test_report_reads_back_every_turn(spark):
    rows = [(c, t, role, text) for c in (1, -7) for t, text in enumerate(ODD) for role in ["user" if t % 2 else "assistant"]]
    rows += [(2, 0, None, "no role"), (3, None, "user", "no turn")]
    got = {r.conv_id: r for r in cf.format_report(spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    turns = "".join(f"{'user' if t % 2 else 'assistant'}\n{x or ''}\n" for t, x in enumerate(ODD))
    loss = "".join(x or "" for x in ODD[::2])
    for c in (1, -7):
        assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == (
            len(ODD), digest(turns), len(loss), digest(loss))
    assert got[2].turns_sha256 == digest("\nno role\n") and got[3].n_turns == 1


def test_attachments_become_ordered_placeholders(spark):
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    rows = [(1, 0, "user", [part("text", "Look: "), part("image", ref="a.png", units=4.0), part("audio", ref="b.wav", units=2.0)]),
            (1, 1, "assistant", [part("text", "Seen."), part("document", ref="c.pdf")]), (1, 2, "user", None)]
    r = cf.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{cf.PART}>")).first()
    assert r.formatted == ("<|turn user|>\nLook: <|image 0|><|audio 1|><|end|>\n"
                           "<|turn assistant|>\nSeen.<|document 2|><|end|>\n<|turn user|>\n<|end|>\n")
    assert [(a.ref, a.tokens) for a in r.attachments] == [("a.png", 1024), ("b.wav", 50), ("c.pdf", 800)]
    assert [r.formatted[x.start:x.end] for x in r.loss] == ["Seen.<|document 2|>"]
    with pytest.raises(ValueError):
        cf.PartVisitor().visit({"type": "video", "text": None, "ref": None, "units": None})


def test_empty_table(spark):
    assert cf.format_report(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
