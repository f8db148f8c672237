"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. The first stage drops null texts and texts under 50 words.
A null language or source forms its own group, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import quoted
from lotledger.llm.jobs import (
    SENTENCEPIECE_MODEL_FILE,
    MIXTURE_CONFIG,
    resolve_tokenizer_path,
)
from lotledger.llm.minhash import drop_near_duplicates
from lotledger.llm.mixing import Mixture
from lotledger.llm.pieces import encode_pieces
from lotledger.llm.quality import drop_outliers
from lotledger.llm.substrings import deduplicate_substrings
from lotledger.sources.folders import materialize
from lotledger.sources.inputs import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_outliers(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, and drop documents left with no words."""
    deduped_df = deduplicate_substrings(docs)
    with_length_df = deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
    return with_length_df.select(*map(quoted, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by the mixture weights. A document sampled twice yields two rows."""
    return Mixture(docs, MIXTURE_CONFIG).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and verify that they decode to the original."""
    keep_cols = ["doc_id", "lang", "source"]
    return encode_pieces(
        docs,
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        verify=True,
        keep=keep_cols,
    )


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_copies),
    ("substring_dedup", cut_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
