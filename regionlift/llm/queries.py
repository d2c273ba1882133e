"""Queries that run each operator with its production settings over a full table in the input folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlift.llm import secret_scan, spans, toxicity
from regionlift.llm.boilerplate import drop_boilerplate
from regionlift.llm.bpe import BytePairCodec
from regionlift.llm.near_duplicates import near_duplicate_classes
from regionlift.llm.neighbours import VectorIndex
from regionlift.llm.packing import pack_pieces
from regionlift.llm.personal_data import BASE_RECOGNISERS, find_personal_data
from regionlift.llm.pieces import split_into_pieces
from regionlift.llm.tables import read_documents, read_table
from regionlift.llm.vocabularies import ID_BYTES, get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 1
NEIGHBOURS, QUERY_EVERY = 20, 20
FOLDS = 5


def personal_data_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and offsets of personal data in each document."""
    findings_df = read_documents(spark, sf_dir).select(
        "doc_id", find_personal_data("text").alias("found")
    )
    return findings_df.select(
        "doc_id",
        *spans.build_audit_columns(
            F.col("found"), [recogniser.kind for recogniser in BASE_RECOGNISERS]
        ),
    )


def secret_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential counts, and the offsets of its credentials and random-looking tokens."""
    docs_df = read_documents(spark, sf_dir)
    findings_df = docs_df.select(
        "doc_id",
        secret_scan.find_secrets("text", secret_scan.fit_thresholds(docs_df)).alias(
            "found"
        ),
    )
    return findings_df.select(
        "doc_id",
        *spans.build_audit_columns(F.col("found"), list(secret_scan.SECRET_PATTERNS)),
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector, excluding the vector itself."""
    vectors_df = read_table(spark, sf_dir, "embeddings")
    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )
    return neighbours_df.orderBy("query_id", "rank")


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    round_trip_df = read_documents(spark, sf_dir).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return round_trip_df.select(
        "doc_id",
        (F.length("trip.ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def packing_plan(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's sequence and offset, with a token id checksum for the job that writes the sequences."""
    pieces_df = split_into_pieces(
        docs_df,
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all documents into 4,096-token sequences."""
    return packing_plan(read_documents(spark, sf_dir), tokenizer_dir)


def without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are common across documents from the same source."""
    return drop_boilerplate(
        read_documents(spark, sf_dir).select("doc_id", "source", "text")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return near_duplicate_classes(read_documents(spark, sf_dir))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on a folder's documents and labels, holding out a fifth of the labels for evaluation."""
    return toxicity.fit_toxicity(
        read_documents(spark, sf_dir),
        read_table(spark, sf_dir, "labels").filter(~_is_held_out()),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = toxicity_model(spark, sf_dir).score("text")
    scored_df = read_documents(spark, sf_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )
