"""Job entry points that run the corpus operators on the tables in a data directory.

======================  ================================================
``documents``           ``doc_id``, ``text``, ``lang``, ``source``
``labels``              ``doc_id`` and ``toxic``, for some documents
``pages``               ``page_id``, ``url``, ``html``
``embeddings``          ``vec_id``, ``embedding``
======================  ================================================
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import language, minhash, quality, token_shards, toxicity, warc
from lotledger.llm.embeddings import VectorSearchConfig, find_near_duplicate_vectors
from lotledger.llm.mixing import Mixture, MixtureConfig, Weights
from lotledger.llm.pieces import encode_pieces
from lotledger.llm.substrings import remove_duplicate_substrings
from lotledger.llm.words import extract_words
from lotledger.plans import job
from lotledger.sources.folders import resolve_output_folder
from lotledger.sources.inputs import read_table

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# Targets 80% of the corpus size, upweighting edited text and lower-resource languages.
MIXTURE_CONFIG = MixtureConfig(
    domain_of_source={
        **dict.fromkeys(["src1", "src2", "src3"], "wiki"),
        **dict.fromkeys(["src4", "src5", "src6", "src7"], "books"),
        **dict.fromkeys(["src8", "src9", "src10", "src11", "src12"], "news"),
    },
    other_domain="web",
    domains=Weights({"web": 0.40, "wiki": 0.25, "books": 0.20, "news": 0.15}),
    languages=Weights({"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14}, other=0.02),
    sources=Weights({"src0": 3.0}),
    share=0.8,
    max_epochs=2,
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], name))


@job
def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag outliers by language and source."""
    quality_df = quality.evaluate_document_quality(
        read_table(spark, data_dir, "documents")
    )
    trailing_cols = ["n_lines", "n_capitals", "distance"]
    return quality_df.select(
        *(name for name in quality_df.columns if name not in trailing_cols),
        *trailing_cols,
    )


@job
def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    documents = read_table(spark, data_dir, "documents")
    return minhash.find_near_duplicates(
        documents, minhash.MinHashConfig(shingle_words, threshold)
    )


@job
def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives and return the records that can be read back.

    Unreadable byte ranges are logged to the ``archive_gaps`` table.
    """
    output_path = resolve_output_folder(spark, output_dir)
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{output_path}/archives"
    )
    records = warc.recover_archives(
        spark, archives, f"{output_path}/archive_gaps", False
    ).records

    def extract_page_id(field: str) -> Column:
        return F.try_element_at("fields", F.lit(field.lower())).cast("bigint")

    return records.select(
        extract_page_id(warc.PAGE_FIELD).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id(warc.ORIGINAL_FIELD).alias("refers_to"),
    )


@job
def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster and whether to keep it."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), VectorSearchConfig(threshold)
    )


@job
def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    model = toxicity.fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "worst_word",
    )


@job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a fifth of them held out from training.

    ``lang_pred`` is the nearest language, even when it is ``rejected`` for low similarity.
    """
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = language.fit_language_model(documents.filter(~is_held_out))
    return language.identify_languages(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


@job
def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to its text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_pieces(
        documents,
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
        verify=True,
    )


@job
def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Deduplicate substrings and return each document's removed word count and output digest."""
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window
    )
    digest = F.sha2(F.concat_ws(" ", extract_words(F.col("text"))), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


@job
def source_mixture(
    spark: SparkSession, data_dir: str, recipe: MixtureConfig = MIXTURE_CONFIG
) -> DataFrame:
    """Sample documents to match domain, language and source weights, upsampling as needed."""
    return Mixture(read_table(spark, data_dir, "documents"), recipe).draws()


@job
def compressed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all token ids as grammar-compressed shards, and checksum each document read back."""
    shards_path = f"{resolve_output_folder(spark, output_dir)}/token_shards"
    documents = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    token_shards.write_token_shards(
        documents, shards_path, tokenizer_path, end_id, by_word=True
    )
    stored_df = token_shards.read_documents(spark, shards_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``, so assignments are stable as the corpus grows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
