"""Test that texts are sent to Python workers in batches of bounded size."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from regionlift.llm.batches import map_batches
from regionlift.llm.tables import SCHEMAS
from tests.builders import make_df


def test_pipeline_limits_arrow_batch_size(spark):
    session = spark.newSession()
    corpus_pipeline.pack_sequences(
        session, make_df(session, SCHEMAS["documents"], []), ""
    )

    texts_df = session.range(0, 300, 1, 1).select(
        F.rpad(F.col("id").cast("string"), 100_000, "x").alias("text")
    )
    batch_bytes = map_batches(
        "text", lambda: lambda batch: [pa.array([batch.nbytes] * len(batch))], "long"
    )
    row_count, max_batch_bytes = (
        texts_df.select(batch_bytes.alias("size"))
        .agg(F.count("size"), F.max("size"))
        .first()
    )
    assert row_count == 300
    assert max_batch_bytes < 9_000_000
