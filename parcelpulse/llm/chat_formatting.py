"""Plain chat transcripts to canonical turns.

A hidden Markov model reads a transcript line by line. Its states are the roles, each on the first
line of a turn or further in; it observes speaker markers ("User:", "### Assistant:", "<|bot|>"), line
lengths, blank lines and punctuation. All probabilities are counted on labelled transcripts, the
marker words too. The Viterbi path gives the roles, so a turn without a marker, or a line that
only looks like one, is settled by what surrounds it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpulse.llm.batches import stored, text_slices

ROLES = ("system", "user", "assistant")
#: Role r starts a turn in state 2r and goes on in state 2r + 1.
STATES = 2 * len(ROLES)
#: A word with punctuation around it that may name a speaker.
_MARKER = re.compile(r"[\s#*\[<|(]{0,8}([^\W\d_]{1,20})(?:[\s*\]>|)]{0,6}:[\s*]*|[\]>|)]{1,4}\s*)")
#: Share of all lines from which any word before a colon or bracket is known: at most 1,000 words.
_LEAST_SHARE = 0.001
#: Rarer words are known as speakers if they were seen this often, and nearly always on the first line of a turn.
_LEAST_SEEN, _LEAST_OPENING = 5, 0.9
_TURNS = "array<struct<role: string, text: string>>"


def line_features(lines: list[str]) -> list[tuple[str, str, str, str]]:
    """Marker word, length class, kind of ending and kind of start of each line."""
    found, blank = [], True
    for line in lines:
        marker = _MARKER.match(line)
        text = line.strip()
        start = "blank" if not text else "upper" if text[0].isupper() else "letter" if text[0].isalpha() else "other"
        found.append((marker[1].lower() if marker else "", str(len(text).bit_length()),
                      text[-1:] if text[-1:] in tuple("?.!:") else "", start + " after blank" * blank))
        blank = not text
    return found


@dataclass
class RoleModel:
    """Log-probabilities: of the first state, from state to state, and per feature of each value by state."""

    start: np.ndarray
    step: np.ndarray
    features: list[dict[str, np.ndarray]]
    unseen: list[np.ndarray]

    def states(self, lines: list[str]) -> np.ndarray:
        """The most probable state of each line; of equal ones the lower."""
        scores = np.array([sum(known.get(value, rest) for known, rest, value in zip(self.features, self.unseen, values))
                           for values in line_features(lines)])
        back = np.zeros((len(lines), STATES), dtype=np.int8)
        best = self.start + scores[0]
        for k in range(1, len(lines)):
            ways = best[:, None] + self.step
            back[k] = ways.argmax(axis=0)
            best = ways[back[k], np.arange(STATES)] + scores[k]
        path = np.empty(len(lines), dtype=np.int64)
        path[-1] = best.argmax()
        for k in range(len(lines) - 1, 0, -1):
            path[k - 1] = back[k, path[k]]
        return path

    def turns(self, text: str) -> list[dict[str, str]]:
        """The turns of a transcript, without markers and outer white space."""
        if not text.strip():
            return []
        lines, found = text.strip("\n").split("\n"), []
        for state, line in zip(self.states(lines), lines):
            if state % 2 == 0:
                marker = _MARKER.match(line)
                known = marker and marker[1].lower() in self.features[0]
                found.append((ROLES[state // 2], [line[marker.end():] if known else line]))
            else:
                found[-1][1].append(line)
        return [{"role": role, "text": "\n".join(lines).strip()} for role, lines in found]


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each state starts, follows another and shows each feature value."""
    for batch in batches:
        events: Counter = Counter()
        for turns in batch.column("turns").to_pylist():
            turns = [(str(t["role"]).lower(), t["text"] or "") for t in turns or () if t]
            if not turns or any(role not in ROLES for role, _ in turns):
                continue
            lines, states = [], []
            for role, text in turns:
                own = text.split("\n")
                lines += own
                states += [2 * ROLES.index(role)] + [2 * ROLES.index(role) + 1] * (len(own) - 1)
            events["start", "", states[0]] += 1
            events.update(("step", str(a), b) for a, b in zip(states[:-1], states[1:]))
            for state, values in zip(states, line_features(lines)):
                events.update((str(k), value, state) for k, value in enumerate(values))
        if events:
            columns = list(zip(*events))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2], pa.int32()),
                                              pa.array(list(events.values()), pa.int64())], names=["kind", "value", "state", "n"])


def fit_role_model(labelled: DataFrame) -> RoleModel:
    """Count a model on labelled transcripts.

    ``turns`` is an array of structs with role and text, the text with its marker as it stands in transcripts.
    Transcripts that are null, empty or hold a role outside ROLES are left out.
    """
    counts = stored(labelled.select(F.col("turns").cast(_TURNS).alias("turns"))
                    .mapInArrow(_count_events, "kind string, value string, state int, n long")
                    .groupBy("kind", "value", "state").agg(F.sum("n").alias("n")))
    lines = counts.where("kind = '1'").agg(F.sum("n")).first()[0] or 0
    speaks = (F.col("all") >= _LEAST_SEEN) & (F.col("opening") >= _LEAST_OPENING * F.col("all"))
    known = (counts.groupBy("kind", "value")
             .agg(F.sum("n").alias("all"), F.sum(F.when(F.col("state") % 2 == 0, F.col("n")).otherwise(0)).alias("opening"))
             .where((F.col("kind") != "0") | (F.col("all") >= _LEAST_SHARE * lines) | speaks))
    start, step = np.full(STATES, 0.1), np.full((STATES, STATES), 0.1)
    start[1::2] = 0
    for a in range(STATES):
        for b in range(1, STATES, 2):
            if a // 2 != b // 2:
                step[a, b] = 0  # a turn does not go on in another role
    values: list[dict[str, np.ndarray]] = [{} for _ in range(4)]
    for row in counts.join(known, ["kind", "value"]).collect():
        if row["kind"] == "start":
            start[row["state"]] += row["n"]
        elif row["kind"] == "step":
            step[int(row["value"]), row["state"]] += row["n"]
        else:
            values[int(row["kind"])].setdefault(row["value"], np.zeros(STATES))[row["state"]] += row["n"]
    totals = [sum(v.values(), np.full(STATES, 0.1)) for v in values]
    # what a state never showed is as improbable in rare states as in common ones
    least = [0.1 * total / total.sum() for total in totals]
    with np.errstate(divide="ignore"):
        return RoleModel(np.log(start / start.sum()), np.log(step / step.sum(axis=1, keepdims=True)),
                         [{k: np.log((n + few) / total) for k, n in v.items()} for v, few, total in zip(values, least, totals)],
                         [np.log(few / total) for few, total in zip(least, totals)])


def render(turns: list[dict[str, str]]) -> str:
    """One text with a marked start and end per turn; the marks' own characters are parted inside a turn."""
    return "".join(f"<|im_start|>{t['role']}\n{t['text'].replace('<|', '< |')}<|im_end|>\n" for t in turns)


def _format(batches: Iterator[pa.RecordBatch], model: RoleModel, kept: list[str]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in text_slices(batches, "text"):
        turns = [model.turns(t or "") for t in batch.column("text").to_pylist()]
        yield batch.select(kept).append_column("turns", pa.array(turns, kind)).append_column("chat", pa.array(map(render, turns), pa.string()))


def format_chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Replace ``text``, a transcript, by ``turns`` (role and text of each turn) and ``chat`` (their canonical text).

    All further columns stay; those named turns or chat are replaced. A null, empty or blank transcript has no turns
    and an empty chat. Repeated rows are parsed alike, one by one. An empty table gives no rows.
    """
    kept = [f for f in transcripts.schema if f.name not in ("text", "turns", "chat")]
    names = [f.name for f in kept]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"turns {_TURNS}", "chat string"])
    return transcripts.select(*(F.col(f"`{n}`") for n in names), "text").mapInArrow(lambda b: _format(b, model, names), schema)
