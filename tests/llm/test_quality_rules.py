"""Rule measures against plain counting, and the verdicts of hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from parcelpulse.llm.quality_rules import rule_measures, with_verdicts

from .rows import documents, sentence

SPACE = r"[^\x20\x09-\x0D]+"


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(SPACE, text)
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counting(spark):
    rng = random.Random(2)
    line = sentence(rng, 7)
    texts = [None, "", "\n \t", "a b c", "a b a b a b a b a b", "a a a a a a", "# * $ %\n&|<>", f"{line}\n{line}\n {line}\r\n{line} \n", "😀 é\x0bß",
             *("\n".join(rng.choice([line, sentence(rng, 4), ""]) for _ in range(rng.randint(1, 12))) for _ in range(30))]
    for r in rule_measures(documents(spark, texts)).collect():
        found = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert found == measures(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_a_bad_host_loses_doubtful_documents_only(spark):
    rng = random.Random(4)
    clean, doubtful = (lambda: sentence(rng, 40)), (lambda: sentence(rng, 40) + " ####")
    rows = [(k, "good", doubtful() + "#" if k < 2 else clean()) for k in range(40)]
    rows += [(k, "bad", clean() if k < 105 else doubtful() + "#") for k in range(100, 140)] + [(200, None, clean()), (201, "good", "few words")]
    found = {r.doc_id: r for r in with_verdicts(rule_measures(spark.createDataFrame(rows, "doc_id long, source string, text string"))).collect()}
    assert all(found[k].kept for k in (*range(40), *range(100, 105), 200))
    assert not any(found[k].kept for k in (*range(105, 140), 201))
    assert found[0].host_rate < 0.5 < found[100].host_rate


def test_no_rows_give_none(spark):
    assert with_verdicts(rule_measures(spark.createDataFrame([], "doc_id long, source string, text string, failed int"))).collect() == []
