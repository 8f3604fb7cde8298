"""Results don't depend on how Spark deals the input files to tasks, which changes when executors come or go."""

from __future__ import annotations

import random
from itertools import count

import pytest

import corpus_pipeline
from parcelpulse.llm import decontamination, license_scan, lm_scoring, minhash_dedup, suffix_dedup
from parcelpulse.llm.batches import numbered, stored

from .rows import sentence

FILES = 40


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents over many files: copies, a shared passage, benchmark quotes and a licence notice."""
    rng = random.Random(5)
    shared, quote = sentence(rng, 90), sentence(rng, 40)
    texts = [sentence(rng, 60) for _ in range(200)]
    texts[20:30] = texts[:10]
    texts[40:50] = [f"{t} {shared} {sentence(rng, 5)}" for t in texts[40:50]]
    texts[60:65] = [f"{t} {quote}" for t in texts[60:65]]
    texts[70] = "This file is licensed under the Apache License, Version 2.0."
    path = str(tmp_path_factory.mktemp("many-files"))
    rows = [(k, t, "en", f"host{k % 7}", len(t)) for k, t in enumerate(texts)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .repartition(FILES).write.parquet(f"{path}/documents.parquet"))
    spark.createDataFrame([(1, quote)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture
def unsteady(spark, monkeypatch):
    """After each stored step another number of cores is assumed."""
    cores = count(2)

    def restless(df):
        rows = stored(df)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", str(7 * next(cores) % 23 + 1))
        return rows

    for module in (corpus_pipeline, decontamination, license_scan, lm_scoring, minhash_dedup, suffix_dedup):
        monkeypatch.setattr(module, "stored", restless)
    yield
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def _results(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    results = {
        "repeats": suffix_dedup.remove_repeats(docs, 256),
        "quotes": decontamination.benchmark_leaks(docs, benchmark),
        "licences": license_scan.scan_licenses(docs.selectExpr("text", "concat(source, '/', doc_id) as path", "doc_id as row")),
        "likeness": lm_scoring.score_documents(docs, docs.where("doc_id < 50"))
        .selectExpr("doc_id", "n_words", "round(difference, 6)"),
    }
    found = {name: sorted(map(str, df.collect())) for name, df in results.items()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
        found[name] = sorted(map(str, docs.collect()))
    return found


@pytest.fixture(scope="module")
def steady(spark, folder):
    return _results(spark, folder)


def test_results_stay_the_same_when_cores_change(spark, folder, steady, unsteady):
    found = _results(spark, folder)
    assert found.keys() == steady.keys()
    for name, rows in steady.items():
        assert rows and found[name] == rows, name
    assert len(steady["repeated passages"]) < len(steady["quality rules"])


def test_numbers_are_unique_and_stay(spark, folder):
    docs = numbered(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id"))
    before = dict(docs.select("doc_id", "row").collect())
    assert len(set(before.values())) == len(before) == 200
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    try:
        assert dict(docs.where("doc_id > 5").select("doc_id", "row").collect()).items() <= before.items()
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
