"""Stored rows: how large the batches are that reach Python."""

from __future__ import annotations

import pyarrow as pa

from parcelpulse.llm.batches import stored

from .rows import documents


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = documents(spark, ["x" * 1_000_000] * 24).coalesce(1)
    found = [r["size"] for r in stored(docs.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) >= 24_000_000 and max(found) < 8_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
