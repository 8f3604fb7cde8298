"""Personal data in texts: patterns propose spans, checks confirm them, words nearby settle the rest.

Each rule has a pattern and, where the kind has one, a check such as the Luhn digit of card numbers or
the mod-97 remainder of bank accounts. A span that fails its check is dropped. How likely a rule's spans are on
their own is its score; a word nearby that names the kind raises it. Spans that reach the least score stay.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from parcelpulse.llm.batches import text_slices

#: What a word nearby adds to a span's score.
NEAR_GAIN = 0.4
#: Characters before a span in which such words count.
NEAR = 40
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _digits(found: str) -> list[int]:
    return [int(c) for c in found if c in "0123456789"]


def is_card(found: str) -> bool:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = _digits(found)[::-1]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(_LUHN_DOUBLED[d] for d in digits[1::2])) % 10 == 0


def is_address(found: str) -> bool:
    """Four parts of at most 255."""
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.split("."))


def is_account(found: str) -> bool:
    """An international bank account number: moved to the end, country and check digits leave 1 by 97."""
    code = found.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def is_key(found: str) -> bool:
    """Letters and digits mixed, as in generated keys."""
    return any(c.isdigit() for c in found) and any(c.isalpha() for c in found)


@dataclass(frozen=True)
class Rule:
    kind: str
    #: The span is the pattern's last group, or the whole match.
    pattern: re.Pattern
    confirms: Callable[[str], bool] = bool
    score: float = 1.0
    #: Words that name the kind, in lower case.
    words: re.Pattern | None = None
    #: Characters that also belong to the span where they stand right before it.
    before: re.Pattern | None = None


# Patterns start with a character that is rare or that can't be inside an earlier try, so a
# text is read about once per rule, however long its runs of letters or digits are.
RULES = (
    Rule("email", re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), before=re.compile(r"[A-Za-z0-9._%+-]+")),
    Rule("ip", re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"), is_address),
    Rule("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), is_card),
    Rule("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda found: 9 <= len(_digits(found)) <= 15),
    Rule("account", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", re.ASCII), is_account, 0.9),
    Rule("local_phone", re.compile(r"\(?\b[0-9]{2,5}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}\b", re.ASCII),
         lambda found: 8 <= len(_digits(found)) <= 12, 0.3, re.compile(r"\b(?:phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono|móvil)\b")),
    Rule("social_security", re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", re.ASCII), score=0.3,
         words=re.compile(r"\b(?:ssn|social security)\b")),
    Rule("secret", re.compile(r"[=:]\s{0,3}[\"']?([A-Za-z0-9_+/-]{16,})"), is_key, 0.3,
         re.compile(r"(?:token|secret|password|passwd|api[_ -]?key|access[_ -]?key)")),
)
#: Kinds whose spans stay whatever else is found.
BASE_KINDS = ("email", "ip", "card", "phone")


def _proposed(rule: Rule, text: str) -> Iterator[tuple[int, int]]:
    """Leftmost spans of a rule that don't overlap each other."""
    done = 0
    for match in rule.pattern.finditer(text):
        start, stop = match.span(rule.pattern.groups)
        if rule.before:
            run = start
            while run > done and rule.before.fullmatch(text[run - 1]):
                run -= 1
            if run == start:
                continue
            start = run
        done = stop
        yield start, stop


def _covered(spans: list[dict]) -> tuple[list[int], list[int]]:
    """Starts and stops of the stretches under any of the spans, in order and apart from each other."""
    starts, stops = [], []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if stops and start <= stops[-1]:
            stops[-1] = max(stops[-1], stop)
        else:
            starts.append(start)
            stops.append(stop)
    return starts, stops


def find_spans(text: str, rules: tuple[Rule, ...] = RULES, least: float = 0.6) -> list[dict]:
    """Kind, start, stop (in characters) and score of each span, in the order of the rules."""
    found: list[dict] = []
    for rule in rules:
        starts, stops = _covered([] if rule.kind in BASE_KINDS else found)
        for start, stop in _proposed(rule, text):
            score = rule.score
            if rule.words and score < least and rule.words.search(text[max(0, start - NEAR):start].lower()):
                score += NEAR_GAIN
            last = bisect_left(starts, stop) - 1
            free = last < 0 or stops[last] <= start
            if score >= least and free and rule.confirms(text[start:stop]):
                found.append({"kind": rule.kind, "start": start, "stop": stop, "score": score})
    return found


def masked(text: str, spans: list[dict]) -> str:
    """The text with the kind in place of each span; of overlapping spans the first one names it."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["stop"])):
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"<{span['kind']}>"]
        at = max(at, span["stop"])
    return "".join(parts) + text[at:]


def find_personal_data(docs: DataFrame, mask: bool = False, least: float = 0.6) -> DataFrame:
    """Find the personal data in each text.

    Takes doc_id and text; returns doc_id and spans (kind, start and stop in characters, score), ordered by kind as
    in the rules, then by start. With ``mask`` it adds text, in which the kind stands in place of each span. Spans of the
    base kinds may overlap those of another kind; other spans that overlap an earlier kind's are left out. Texts are read
    whole, however long. A null or empty text has no spans, repeated rows keep a row each, an empty table gives no rows,
    and further columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            spans = [find_spans(t, least=least) if t else [] for t in texts]
            columns = [batch.column("doc_id"), pa.array(spans, kind)]
            if mask:
                columns.append(pa.array([t and masked(t, s) for t, s in zip(texts, spans)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "spans", "text"][:len(columns)])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {dict(docs.dtypes)['doc_id']}, spans array<struct<kind: string, start: long, stop: long, score: double>>"
        + (", text string" if mask else ""))
