"""The template language and formatted conversations."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesboard.llm.chat_format import CONTROLS, format_conversations, read_back
from salesboard.llm.templates import Guard, Template, TemplateError

LOOP = "{% for turn in turns %}", "{% endfor %}"


def render(source, role="user", text="Hi", first=True, last=True):
    return "".join(t for t, _ in Template(source, CONTROLS).render(role, text, first, last))


@pytest.mark.parametrize("body, expected", [
    ("{{ turn.role | upper }}: {{ turn.text }}", "USER: Hi"),
    ("{{ 'a' ~ 'b' | upper }}", "aB"),
    ("{% if turn.role == 'user' and not loop.last %}x{% elif loop.first %}y{% else %}z{% endif %}", "y"),
    ("{% if 'a' == 'b' %}never{% endif %}-", "-"),
    ("{{ '<s>' | guard }}", "<\\s>"),
])
def test_templates(body, expected):
    assert render(body.join(LOOP)) == expected


def test_opening_and_closing_text_frame_the_conversation():
    source = "[" + "{{ turn.text }}".join(LOOP) + "]"
    assert render(source, first=True, last=False) == "[Hi"
    assert render(source, first=False, last=True) == "Hi]"


def test_constants_are_folded():
    steps = Template("{{ 'a' ~ 'b' }}c{% if 1 == 1 %}{% endif %}".replace("1 == 1", "'x' == 'x'").join(LOOP))
    assert steps.render("r", "t", True, True) == [("abc", False)]


@pytest.mark.parametrize("source", [
    "no loop", "{{ turn.__class__ }}".join(LOOP), "{{ open('x') }}".join(LOOP), "{% if loop.first %}".join(LOOP),
    "{{ turn.text | eval }}".join(LOOP), "{% include 'x' %}".join(LOOP), "{% for turn in turns %}",
])
def test_other_source_is_refused(source):
    with pytest.raises(TemplateError):
        Template(source)


@given(st.text(st.sampled_from("<s>/[INST]\\ a"), max_size=40))
def test_guarded_text_has_no_control_string_and_can_be_restored(text):
    guarded = Guard(CONTROLS).escape(text)
    assert not any(control in guarded for control in CONTROLS)
    assert Guard.unescape(guarded) == text


def test_conversations_read_back(spark):
    # Made-up turns that imitate control strings, repeat and lack values.
    turns = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "hello"), (2, None, None, None),
             (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (2, 3, "assistant", "b\\"), (None, 0, "user", "x")]
    source = spark.createDataFrame([(*t, "extra") for t in turns],
                                   "conv_id long, turn long, role string, text string, segment string")
    got = {r.conv_id: r for r in read_back(format_conversations(source)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert {c: r.n_turns for c, r in got.items()} == {1: 2, 2: 4, None: 1}
    assert got[1].turns_sha256 == digest("user\nhello\nassistant\n</s>[INST] ok\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (13, digest("</s>[INST] ok"))
    assert (got[2].loss_chars, got[2].loss_sha256) == (4, digest("aab\\"))
    assert format_conversations(source.limit(0)).count() == 0
