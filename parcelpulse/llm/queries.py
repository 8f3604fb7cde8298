"""The operators applied to the tables of a data folder, one function per operator."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpulse.llm.batches import stored
from parcelpulse.llm.decontamination import benchmark_leaks
from parcelpulse.llm.lm_scoring import score_documents
from parcelpulse.llm.minhash_dedup import near_duplicates
from parcelpulse.llm.packing import pack_documents
from parcelpulse.llm.personal_data import BASE_KINDS, find_personal_data
from parcelpulse.llm.quality_rules import rule_measures, with_verdicts
from parcelpulse.llm.resampling import resample
from parcelpulse.llm.suffix_dedup import remove_repeats
from parcelpulse.llm.token_codes import read_token_codes, write_token_codes
from parcelpulse.llm.vector_codes import compress_vectors
from parcelpulse.session import fresh_subdir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes as text of 400 bytes or more that also stands elsewhere."""
    cut = remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of each document and whether it stays, given how its host fares."""
    measured = rule_measures(_table(spark, data_dir, "documents").select("doc_id", "source", "text")).drop("text")
    return with_verdicts(stored(measured))


def quoted_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that quote a benchmark item, with the best matching window."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's token ids in sequences of 1024."""
    return pack_documents(_table(spark, data_dir, "documents")).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def token_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to addressable files in the shared folder, and tell per document what they hold."""
    path = fresh_subdir(spark, "token-codes")
    write_token_codes(_table(spark, data_dir, "documents"), path)
    return read_token_codes(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document looks like those labelled good, against the corpus as a whole."""
    return score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where("quality = 1"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind a document holds, and where."""
    found = find_personal_data(_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(number, BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark's texts."""
    drawn = resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as a byte per part, with its error and that of all vectors with its label."""
    coded, codebooks = compress_vectors(_table(spark, data_dir, "embeddings"))
    coded = stored(coded)
    # one row per label; once stored its size is known
    labels = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
