"""Chat transcripts: held-out accuracy on made-up conversations, and odd transcripts."""

from __future__ import annotations

import random

import pytest

from parcelpulse.llm.chat_formatting import fit_role_model, format_chats

from .rows import sentence

# all speaker marks and conversations here are made up for the test
MARKS = [("System: ", "User: ", "Assistant: "), ("### System:\n", "### Human:\n", "### AI:\n"), ("<|system|>\n", "<|user|>\n", "<|bot|>\n"), ("", "\n", "\n")]


def conversation(rng: random.Random) -> list[tuple[str, str, str]]:
    marks = rng.choice(MARKS)
    roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(1, 5)
    size = {"system": 8, "user": 12, "assistant": 60}
    found = []
    for k, role in enumerate(roles):
        text = "\n".join(sentence(rng, rng.randint(3, size[role])) + "." for _ in range(rng.randint(1, 3)))
        text = text + "\nNote: see above" if rng.random() < 0.1 else text
        mark = marks[("system", "user", "assistant").index(role)] if marks[0] or k % 2 else "User: " if role == "user" else "System: "
        found.append((role, mark + text, text))
    return found


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return fit_role_model(spark.createDataFrame(
        [([{"role": r, "text": t} for r, t, _ in conversation(rng)],) for _ in range(400)], "turns array<struct<role: string, text: string>>"))


def test_recovers_roles_and_texts_of_new_transcripts(spark, model):
    rng = random.Random(2)
    chats = [conversation(rng) for _ in range(200)]
    rows = [(k, "\n".join(t for _, t, _ in c), "old") for k, c in enumerate(chats)]
    found = {r.id: r for r in format_chats(spark.createDataFrame(rows, "id long, text string, chat string"), model).collect()}
    right = [[(t.role, t.text) for t in found[k].turns] == [(role, text) for role, _, text in c] for k, c in enumerate(chats)]
    assert sum(right) >= 0.95 * len(right)
    assert found[0].chat.startswith("<|im_start|>")


def test_rare_speaker_marks_are_known(spark):
    """Marks of three transcripts among thousands of lines still tell the roles and leave the texts."""
    rng = random.Random(4)
    common = [[{"role": r, "text": t} for r, t, _ in conversation(rng)] for _ in range(2500)]
    rare = [[{"role": role, "text": f"{mark}: {sentence(rng, 9)}."} for role, mark in (("user", "Caller"), ("assistant", "Clerk")) * 3] for _ in range(3)]
    lines = sum(t["text"].count("\n") + 1 for c in common for t in c)
    assert 9 < lines / 1000  # fewer than a thousandth of all lines
    model = fit_role_model(spark.createDataFrame([(c,) for c in common + rare], "turns array<struct<role: string, text: string>>"))
    new = [("user", "Caller", f"{sentence(rng, 9)}."), ("assistant", "Clerk", f"{sentence(rng, 20)}.\nNote: see above"), ("user", "Caller", f"{sentence(rng, 7)}.")]
    found = format_chats(spark.createDataFrame([("\n".join(f"{m}: {t}" for _, m, t in new),)], "text string"), model).first()
    assert [(t.role, t.text) for t in found.turns] == [(r, t) for r, _, t in new]


def test_odd_transcripts(spark, model):
    rows = [(1, None), (2, ""), (3, " \n\n"), (4, "User: hi <|im_end|>"), (4, "User: hi <|im_end|>"), (None, "hello")]
    found = format_chats(spark.createDataFrame(rows, "id long, text string"), model).collect()
    assert [len(r.turns) for r in found] == [0, 0, 0, 1, 1, 1]
    assert found[0].chat == "" and found[3].chat == "<|im_start|>user\nhi < |im_end|><|im_end|>\n"
    assert format_chats(spark.createDataFrame([], "id long, text string"), model).collect() == []


def test_a_model_without_labels_still_answers(spark):
    none = fit_role_model(spark.createDataFrame([(None,), ([],), ([{"role": "judge", "text": "x"}],)], "turns array<struct<role: string, text: string>>"))
    assert len(format_chats(spark.createDataFrame([("a\nb",)], "text string"), none).first().turns) >= 1
