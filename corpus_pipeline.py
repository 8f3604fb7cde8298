"""Documents to training sequences, in five stages that each work on what the one before kept.

A stage takes the session, its documents (read from stored files) and the data folder, and returns a DataFrame.
Each result is written before the next stage reads it, so a lost executor costs one stage at most. Ids may repeat
or be missing: stages number the stored rows and decide on each row by its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpulse.llm.batches import numbered, stored
from parcelpulse.llm.decontamination import benchmark_leaks
from parcelpulse.llm.minhash_dedup import near_duplicates
from parcelpulse.llm.packing import pack_documents
from parcelpulse.llm.quality_rules import rule_measures, with_verdicts
from parcelpulse.llm.suffix_dedup import remove_repeats
from parcelpulse.session import fresh_subdir


#: Shortest repeated passage that is cut out, in bytes: about 50 words.
PASSAGE_BYTES = 256
#: Chunks of text whose token ids a Python process remembers. It keeps their memory for a while after packing, beside what comes next.
REMEMBERED_CHUNKS = 400_000


def _numbered_rows(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows as ``document`` with a number ``row`` each, and their texts with that number as doc_id."""
    rows = numbered(docs.select(F.struct(*docs.columns).alias("document")))
    return rows, rows.select(F.col("row").alias("doc_id"), "document.text")


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose row number is not among those that go.

    The numbers are stored first: Spark then knows their size, and leaves the texts in place where they are few.
    """
    return rows.join(stored(gone.select("row")), "row", "left_anti").select("document.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules or their host's verdict reject.

    A null or empty text has no words and goes. Texts are judged whole, however long. Documents without a source
    form one host; a host whose failure rate equals the limit is not condemned. Repeated rows are judged one by one.
    """
    rows, _ = _numbered_rows(docs)
    measured = rule_measures(rows.select("row", "document.text", "document.source"))
    return _without(rows, with_verdicts(stored(measured.select("row", "source", "base_failed", "failed"))).where("not kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; of equal ids the first row's.

    Missing ids come after all others. Documents without a text are nobody's copies and stay.
    """
    rows, texts = _numbered_rows(docs)
    groups = stored(near_duplicates(texts).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))
    several = (groups.join(rows.select("row", "document.doc_id"), "row").groupBy("group")
               .agg(F.count("*").alias("n"), F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "row")).alias("first"))
               .where("n > 1").select("group", F.col("first.row").alias("first")))
    return _without(rows, groups.join(several, "group").where("row <> first"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take long passages that stand more than once out of the texts, all their occurrences.

    Documents of which no word is left go; those without repeats stay as they are, null and empty texts included.
    """
    rows, texts = _numbered_rows(docs)
    cut = stored(remove_repeats(texts, PASSAGE_BYTES).where("size(spans) > 0").select(F.col("doc_id").alias("row"), "kept"))
    # a cut inside a character leaves bytes of it that are no text
    text = (F.when(F.is_valid_utf8("kept"), F.col("kept").cast("string"))
            .otherwise(F.replace(F.make_valid_utf8("kept"), F.lit("\ufffd"), F.lit(""))))
    document = F.col("document").withField("text", text).withField("n_chars", F.length(text).cast(dict(docs.dtypes)["n_chars"]))
    return (rows.join(cut, "row", "left")
            .where(F.col("kept").isNull() | text.rlike(r"[^\x20\x09-\x0D]"))
            .select(F.when(F.col("kept").isNull(), F.col("document")).otherwise(document).alias("document")).select("document.*"))


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that quote a benchmark item; those without a text quote none and stay."""
    rows, texts = _numbered_rows(docs)
    leaks = benchmark_leaks(texts, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(rows, leaks.select(F.col("doc_id").alias("row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining texts into training sequences, with their token ids."""
    return pack_documents(docs, remembered=REMEMBERED_CHUNKS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark quotes", drop_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = fresh_subdir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
