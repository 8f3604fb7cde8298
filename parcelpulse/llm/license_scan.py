"""Licences of files, from their own notices or from the nearest licence file above them.

A passage of a file is a run of lines written mostly in words of the licence templates. Passages and
templates become sparse TF-IDF vectors, weighted by how many files of the whole collection use a word,
and are compared by cosine. A file without a notice of its own takes the licence of the nearest directory
above it that has a licence file, found by joining directories on their paths. Terms that no template fits
are reported as unknown, so that nobody takes the file for one under the licence above it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpulse.llm.batches import numbered, stored, text_slices
from parcelpulse.llm.license_templates import RESERVED, TEMPLATES

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Names of files that speak for their directory.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice|unlicense)([._-].*)?$"
#: What a licence is called that no template fits.
UNKNOWN = "unknown"
#: Wording by which a file states terms of its own.
STATES_TERMS = (r"(?i)\b(licen[cs]ed\s+(to\s+\S+\s+)?under|(released|distributed|available)\s+under\s+(the|an?)\s+(\S+\s+){0,6}licen[cs]e"
                r"|all\s+rights\s+(are\s+)?reserved|spdx-license-identifier|permission\s+is\s+(hereby\s+)?granted"
                r"|governed\s+by\s+(the|an?)\s+(\S+\s+){0,6}licen[cs]e)")
#: Templates, at most; they are sent to every executor.
MOST_TEMPLATES = 5_000


def words_of(text: str) -> list[str]:
    """Words in lower case, with inner full stops and hyphens."""
    return _WORD.findall(text.lower())


def passages(text: str, known: set[str]) -> list[list[str]]:
    """Word lists of the runs of lines of which over half the words are known; lines without words don't part a run."""
    found: list[list[str]] = []
    going = False
    for line in text.split("\n"):
        words = words_of(line)
        if not words:
            continue
        fits = 2 * sum(w in known for w in words) > len(words)
        if fits and going:
            found[-1] += words
        elif fits:
            found.append(words)
        going = fits
    return found


def _find_passages(batches: Iterator[pa.RecordBatch], known: set[str]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array([passages(t, known) for t in texts], pa.list_(pa.list_(pa.string()))),
             pa.array([sorted(known.intersection(words_of(t))) for t in texts], pa.list_(pa.string()))],
            names=["row", "passages", "terms"])


class TemplateIndex:
    """TF-IDF vectors of the templates, by term."""

    def __init__(self, templates: list[tuple[str, str]], files_with: dict[str, int], files: int):
        self.names = [name for name, _ in templates]
        self.idf = {w: np.log((1 + files) / (1 + files_with.get(w, 0))) + 1 for _, text in templates for w in words_of(text)}
        self.rare = np.log(1 + files) + 1
        self.postings: dict[str, list[tuple[int, float]]] = {}
        for k, (_, text) in enumerate(templates):
            vector = self._vector(words_of(text))
            for word, weight in vector.items():
                self.postings.setdefault(word, []).append((k, weight))

    def _vector(self, words: list[str]) -> dict[str, float]:
        weights = {w: (1 + np.log(n)) * self.idf.get(w, self.rare) for w, n in Counter(words).items()}
        norm = np.sqrt(sum(x * x for x in weights.values()))
        return {w: x / norm for w, x in weights.items()}

    def best(self, words: list[str]) -> tuple[float, str | None]:
        """The greatest cosine and its licence; of equal ones the first template's."""
        cosines = np.zeros(len(self.names))
        for word, weight in self._vector(words).items():
            for k, other in self.postings.get(word, ()):
                cosines[k] += weight * other
        k = int(cosines.round(9).argmax())
        return float(cosines[k]), self.names[k]


def _match(batches: Iterator[pa.RecordBatch], index: TemplateIndex, least: float) -> Iterator[pa.RecordBatch]:
    """The closest template of each file; reserved rights, which many licences open with, come after any licence."""
    for batch in batches:
        best = [max((index.best(p) for p in found), key=lambda x: (x[0] >= least and x[1] != RESERVED, x[0])) for found in batch.column("passages").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([b[1] for b in best], pa.string()),
                                          pa.array([b[0] for b in best], pa.float64())], names=["row", "license", "similarity"])


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.6) -> DataFrame:
    """Find the licence of each file.

    Takes path (parts divided by /) and text, read from stored files. Adds license, similarity (cosine of the
    passage that told, ``least`` or more) and declared_in, the path of the file that holds it: the file itself, or
    the licence file of the nearest directory above. All three are null where nothing was found. A file that states
    terms no template fits, and a licence file with any such text, has the licence ``unknown`` without a similarity,
    which files below a licence file inherit too. Of equally similar
    licence files in a directory the first path counts. Null and empty texts hold no notice, a file without a path
    inherits nothing, repeated rows are judged one by one, an empty table gives no rows, all further columns stay, and
    input columns with the names of the added ones are replaced.
    """
    if not 0 < len(templates) <= MOST_TEMPLATES:
        raise ValueError(f"between 1 and {MOST_TEMPLATES} templates can be used")
    files = numbered(files.drop("license", "similarity", "declared_in"), "_file")
    known = {w for _, text in templates for w in words_of(text)}
    found = stored(files.select(F.col("_file").alias("row"), "text").mapInArrow(
        lambda b: _find_passages(b, known), "row long, passages array<array<string>>, terms array<string>"))
    # one row per word of the templates
    files_with = {r["term"]: r["count"] for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    index = TemplateIndex(templates, files_with, found.count())
    own = (found.where("size(passages) > 0").select("row", "passages")
           .mapInArrow(lambda b: _match(b, index, least), "row long, license string, similarity double").where(F.col("similarity") >= least))
    directory = F.when(F.contains("path", F.lit("/")), F.regexp_extract("path", "^(.*)/", 1)).when(F.col("path").isNotNull(), "")
    speaks = F.coalesce(F.regexp_extract("path", "([^/]*)$", 1).rlike(LICENSE_FILE), F.lit(False))
    states = F.col("text").rlike(STATES_TERMS) | (speaks & F.col("text").rlike(r"\S"))
    declared = stored(files.withColumn("_states", states).drop("text").join(own.withColumnRenamed("row", "_file"), "_file", "left")
                      .withColumn("license", F.coalesce("license", F.when(F.col("_states"), UNKNOWN)))
                      .drop("_states").withColumn("_directory", directory))
    speaking = (declared.where(F.col("license").isNotNull() & speaks)
                .groupBy(F.col("_directory").alias("_above"))
                .agg(F.min(F.struct((-F.coalesce("similarity", F.lit(0.0))).alias("order"), "path", "license", "similarity")).alias("_from")))
    # each directory looks up once, however many files it holds
    parts = F.split("_directory", "/")
    above = (declared.where("license is null and _directory is not null").select("_directory").distinct()
             .withColumn("_depth", F.explode(F.sequence(F.lit(0), F.when(F.col("_directory") == "", 0).otherwise(F.size(parts)))))
             .withColumn("_above", F.array_join(F.slice(parts, 1, F.col("_depth")), "/"))
             .join(speaking, "_above").groupBy("_directory").agg(F.max_by("_from", "_depth").alias("_from")))
    told = F.col("license").isNotNull()
    return (declared.join(above, "_directory", "left")
            .withColumn("declared_in", F.when(told, F.col("path")).otherwise(F.col("_from.path")))
            .withColumn("similarity", F.when(told, F.col("similarity")).otherwise(F.col("_from.similarity")))
            .withColumn("license", F.coalesce("license", "_from.license")).drop("_directory", "_from", "_file"))
