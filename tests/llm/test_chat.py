"""Chat formatting: every conversation can be read back.  All conversations are made up for the test."""

from hashlib import sha256

import pytest

from holdmark.llm import chat
from holdmark.llm.queries import formatted_conversations

TEXTS = ["", "hello", "</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "<", "[", "/s>", "\\", "[TURN]user[SAYS]x[/TURN]", "<<s>>", "é\n\n"]
ROWS = [
    (1, 2, "assistant", TEXTS[2]), (1, 1, "user", TEXTS[2]), (1, 0, "system", None), (1, 3, "user", TEXTS[3]), (1, 4, "assistant", "é"),
    (2, 0, "assistant", "first"), (2, 1, "user", ""),
    (3, 0, None, "no role"), (3, 0, None, "no role"), (3, None, "tool</s>", "x"),
]


@pytest.mark.parametrize("role", ["user", "assistant", "system", "", "tool", "</s>", "[SAYS]\\"])
def test_turns_can_be_read_back(role):
    template = chat.INSTRUCTIONS
    for text in TEXTS:
        whole = [template.turn(role, text), template.turn("user", text), template.turn("assistant", text)]
        formatted = "".join(part for turn in whole for part, _ in turn)
        assert [*template.parse(formatted)] == [(role, text), ("user", text), ("assistant", text)]
    assert "".join(part for part, _ in template.turn("user", "a < b \\ [c]")) == "[INST]a < b \\ [c][/INST]"


def test_marks_that_could_be_mistaken():
    marks = {"user": chat.Marks("<a>", "<b>")}
    for after in ("<a>", "x<", "\\>", ">", "-<a>"):
        with pytest.raises(ValueError):
            chat.Template(marks, chat.Marks("<c>", after), "<d>", {})


def test_conversations(spark):
    docs = spark.createDataFrame([(*row, "x", 1) for row in ROWS], "conv_id long, turn long, role string, text string, segments string, place int")
    expected = {}
    for conv in (1, 2, 3):
        turns = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in ROWS if c == conv))
        learned = "".join(x for *_, r, x in turns if r == "assistant")
        told = "".join(f"{r}\n{x}\n" for *_, r, x in turns)
        expected[conv] = (len(turns), sha256(told.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), conv == 1)
    got = {r.conv_id: r for r in formatted_conversations(docs).collect()}
    assert {c: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256, r.in_order) for c, r in got.items()} == expected
    rows = sorted(chat.format_conversations(docs).where("conv_id = 2").collect(), key=lambda r: r.place)
    assert [(r.place, [tuple(s) for s in r.segments], r.in_order) for r in rows] == [
        (0, [("<s>", False), ("first", True), ("</s>", False)], False), (1, [("[INST]", False), ("", False), ("[/INST]", False)], False)
    ]
    assert formatted_conversations(docs.limit(0)).count() == 0
