"""Personal data against the plain patterns, and the checks and context words that decide the rest."""

from __future__ import annotations

import random
import re
import time

import pytest

from parcelpulse.llm.personal_data import BASE_KINDS, find_personal_data, find_spans, is_account, is_address, is_card

from .rows import documents

# the same kinds, searched the plain way
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(d := re.sub(r"\D", "", x)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(re.sub(r"\D", "", x)) <= 15),
}


def luhn(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + k % 2)) for k, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def plain(text: str) -> list[tuple]:
    return [(kind, *m.span()) for kind, (pattern, good) in PLAIN.items() for m in re.finditer(pattern, text) if good(m[0])]


def base(text: str) -> list[tuple]:
    return [(s["kind"], s["start"], s["stop"]) for s in find_spans(text) if s["kind"] in BASE_KINDS]


@pytest.mark.parametrize("alphabet", ["a@.-", "12.", "0 -9", "+1 ()-.4", "a@1.+ -é", "@.x1\n"])
def test_equals_plain_patterns(alphabet):
    rng = random.Random(alphabet)
    for _ in range(4000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(45)))
        assert base(text) == plain(text), text


def test_checks():
    # numbers published for testing, none of them in use
    assert is_card("4111 1111-1111 1111") and not is_card("4111 1111 1111 1112") and not is_card("0" * 12)
    assert is_account("GB82 WEST 1234 5698 7654 32") and not is_account("GB82 WEST 1234 5698 7654 33")
    assert is_address("255.0.010.1") and not is_address("256.1.1.1")


def test_context_decides():
    # made up for the test
    def kinds(text):
        return [(s["kind"], text[s["start"]:s["stop"]]) for s in find_spans(text)]

    assert kinds("Phone: (020) 555-0199 now") == [("local_phone", "(020) 555-0199")]
    assert kinds("Article (020) 555-0199 now") == []
    assert kinds("Tel +1 (020) 555-0199") == [("phone", "+1 (020) 555-0199")]  # not twice
    assert kinds("SSN 078-05-1120, part 078-05-1120-x" + " " * 50 + "078-05-1120")[0] == ("social_security", "078-05-1120")
    assert kinds('token = "0badc0ffee0badc0ffee"; colour = "0badc0ffee0badc0ffee"')[:1] == [("secret", "0badc0ffee0badc0ffee")]
    assert kinds("to GB82 WEST 1234 5698 7654 32.") == [("account", "GB82 WEST 1234 5698 7654 32")]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a.", "+1", "a@", "A1B2 ", "(1", "= "])
def test_long_runs_take_no_longer(unit):
    began = time.process_time()
    find_spans(unit * (1_000_000 // len(unit)))
    assert time.process_time() - began < 10


def test_odd_rows(spark):
    texts = [None, "", "a@b.c", "a@b.c", "é 1.2.3.4", "word " * 600_000 + "a@b.c"]
    found = find_personal_data(documents(spark, texts, [1, 2, 3, 3, None, 5]), mask=True)
    rows = {(r.doc_id, r.text if r.text is None else r.text[-7:], tuple((s.kind, s.start, s.stop) for s in r.spans)) for r in found.collect()}
    assert rows == {(1, None, ()), (2, "", ()), (3, "<email>", (("email", 0, 5),)), (None, "é <ip>", (("ip", 2, 9),)),
                    (5, "<email>", (("email", 3_000_000, 3_000_005),))}
    assert found.count() == len(texts)
    assert find_personal_data(documents(spark, texts).where("false")).isEmpty()
