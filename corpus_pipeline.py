"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return only the columns of the documents table,
with `n_chars` matching the text length. Null text stays null until packing, where it is treated as empty, and
every stage accepts an empty table. See each operator's docstring for other edge cases.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlift.llm import toxicity
from regionlift.llm.batches import limit_arrow_batches
from regionlift.llm.boilerplate import drop_boilerplate
from regionlift.llm.near_duplicates import drop_near_duplicates
from regionlift.llm.personal_data import mask_personal_data
from regionlift.llm.queries import packing_plan, toxicity_model
from regionlift.llm.stage_store import StageStore
from regionlift.llm.tables import read_documents, read_table
from regionlift.runtime import build_session, scratch, stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    limit_arrow_batches(spark)
    score = toxicity_model(spark, sf_dir).score("text")
    return docs.select(DOCUMENT_COLUMNS).filter(score < toxicity.THRESHOLD)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent across documents from the same source. No documents are dropped."""
    return _recompute_n_chars(drop_boilerplate(docs.select(DOCUMENT_COLUMNS)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII (addresses and personal numbers) with placeholders such as `<EMAIL>`. No documents are dropped."""
    return _recompute_n_chars(
        docs.select(DOCUMENT_COLUMNS).withColumn("text", mask_personal_data("text"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    limit_arrow_batches(spark)
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result in shared storage."""
    *cleaning_stages, (final_name, final_transform) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch(spark, "corpus") as materialise:
        for _, transform in cleaning_stages:
            docs = materialise(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir), final_name)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint every stage under `output` and return the results keyed by stage name.

    An interrupted run resumes after its last completed stage, even if the whole cluster was lost.
    """
    docs, results = read_documents(spark, sf_dir), {}
    store = StageStore.for_inputs(output, docs, read_table(spark, sf_dir, "labels"))
    for name, transform in STAGES:
        checkpoint = store.read(name)
        docs = results[name] = (
            store.write(name, transform(spark, docs, sf_dir))
            if checkpoint is None
            else checkpoint
        )
    return results


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and plan its training sequences. Run again to resume."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder that keeps the result of every stage"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine instead of a cluster"
    )
    options = parser.parse_args(arguments)
    for name, df in run_with_checkpoints(
        build_session(options.cores), options.corpus, options.output
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
