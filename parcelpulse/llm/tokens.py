"""Token ids of whole texts, by a byte-level BPE vocabulary of the tokenizers library."""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct chunks whose ids a Python process remembers as a rule, about 200 bytes each.
REMEMBERED = 1_200_000
#: Text bytes encoded at once; in more text, more chunks recur.
ENCODED_BYTES = 2_000_000
#: New chunks encoded as one text.
_TOGETHER = 50
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LONE_BREAK = r"(\S)\n(\S)"


class Encoder:
    """Encodes texts chunk by chunk, each distinct chunk once.

    A byte-level vocabulary never merges across a lone space, so the text before it and the
    text from it on are encoded independently. The same goes for a lone line break where the vocabulary
    parts it from the text around it. Ids come as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, vocabulary: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._remembered = remembered
        # the byte-level alphabet writes a space as this letter
        spaced = [i for token, i in self._tokenizer.get_vocab().items() if token.startswith("\u0120")]
        self._starts_with_space = np.zeros(self._tokenizer.get_vocab_size() + 1, dtype=bool)
        self._starts_with_space[spaced] = True
        whole, *parts = self._ids([" x.\nx.", " x.", "\n", "x."])
        self._parts_lines = np.array_equal(whole, np.concatenate(parts))
        self._before_line = 4 * len(self._ids([" x"])[0])
        #: Ids of a space and the chunk after it, or of a chunk that starts with its own line break; none if further
        #: white space at the chunk's edge rules that out.
        self._known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        plain = [c for c in new if (word := c.removeprefix("\n")) and word.strip() == word]
        if len(plain) < len(new):
            self._known.update(dict.fromkeys(new, b""))
        if plain:
            # a line break can't follow a space here, so a letter whose ids are dropped again stands between them
            lines = [c[0] == "\n" for c in plain]
            texts = ["x" + c if line else c for c, line in zip(plain, lines)]
            ids = np.concatenate(self._ids([" " + " ".join(texts[k:k + _TOGETHER]) for k in range(0, len(texts), _TOGETHER)]))
            edges = [*(4 * np.flatnonzero(self._starts_with_space[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            self._known.update(zip(plain, (data[a + line * self._before_line:b] for a, b, line in zip(edges, edges[1:], lines)), strict=True))

    def encode(self, texts: pa.Array, end: int) -> list[bytes]:
        """The ids of each text (a null is empty), closed by the id ``end``."""
        texts = texts.fill_null("")
        # words that only a line break joins hardly recur together
        split = pc.split_pattern(pc.replace_substring_regex(texts, _LONE_BREAK, "\\1 \n\\2") if self._parts_lines else texts, " ")
        edges, chunks = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py(), split.flatten()
        later = np.ones(len(chunks), dtype=bool)
        later[edges[:-1]] = False
        begins = chunks.filter(pa.array(~later)).to_pylist()
        coded = chunks.filter(pa.array(later)).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # faster than to_pylist
        ids = list(map(self._known.get, distinct))
        new = [c for c, i in zip(distinct, ids) if i is None]
        if len(self._known) + len(new) > self._remembered:  # start afresh with those in use
            self._known = {c: i for c, i in zip(distinct, ids) if i is not None}
        self._learn(new)
        ids = [self._known[c] if i is None else i for c, i in zip(distinct, ids)]

        # what each text is put together from: its own beginning, chunks that may recur, and the end
        pieces = [*ids, *(i.tobytes() for i in self._ids(begins)), end.to_bytes(4, "little")]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        order = np.empty(len(chunks), np.int64)
        order[later] = coded.indices.to_numpy()
        order[~later] = len(ids) + np.arange(len(texts))
        unknown = np.flatnonzero(later & (sizes[order] == 0))
        order = np.insert(order, edges[1:], len(pieces) - 1)
        counts = sizes[order]
        stops = np.cumsum(counts)
        begin = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(pieces), "<u4")[np.repeat(begin[order] - stops + counts, counts) + np.arange(stops[-1] if len(stops) else 0)].tobytes()
        text_stops = (4 * stops[edges[1:] + np.arange(len(texts))]).tolist()
        encoded = [data[a:b] for a, b in zip([0, *text_stops], text_stops)]

        # further white space beside a space: such texts are cut at lone spaces only
        odd = set((np.searchsorted(edges, unknown, side="right") - 1).tolist())
        odd.update(np.flatnonzero(pc.match_substring(texts, " \n").to_numpy(zero_copy_only=False)).tolist())
        odd.update(k for k, b in enumerate(begins) if b[-1:].isspace() or (not b and edges[k + 1] - edges[k] > 1))
        for k in odd:
            parts = self._ids([c if not n else " " + c for n, c in enumerate(_LONE_SPACE.split(texts[k].as_py()))])
            encoded[k] = b"".join([*(p.tobytes() for p in parts), end.to_bytes(4, "little")])
        return encoded


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str, remembered: int = REMEMBERED) -> Encoder:
    """One encoder per vocabulary and Python process."""
    return Encoder(vocabulary, remembered)


def vocabulary_text(path: str | None) -> str:
    """The vocabulary file's content; without a path, byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
