"""Queries that run each corpus operator on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.llm import token_shards, warc
from rostersift.llm.decontamination import find_leaks, flag_contaminated
from rostersift.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from rostersift.llm.lexical_search import rank_documents
from rostersift.llm.near_duplicates import near_duplicate_groups
from rostersift.llm.neighbours import nearest_neighbours
from rostersift.llm.quality import RuleEnsemble, fit_quality_rules, score_quality
from rostersift.llm.repeated_passages import remove_repeated_passages
from rostersift.llm.sentence_pieces import encode_pieces
from rostersift.llm.tables import is_held_out, load_table, load_texts
from rostersift.llm.token_counts import max_prefix_length, count_tokens
from rostersift.sources.scratch import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 0
TOKEN_LIMIT = 512


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose vec_id is divisible by 50."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def encode_sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to its text."""
    return encode_pieces(load_texts(spark, data_dir), PIECE_MODEL_FILE).drop("text")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back via the index, and summarize each record."""
    archive_dir = new_scratch_path(spark, "warc")
    index = warc.write_archives(load_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_pages(index, archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document in both the training and held-out sets."""
    predictions = identify_languages(
        load_texts(spark, data_dir), train_language_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document in both the training and held-out sets."""
    scored = score_quality(
        load_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicate_groups(load_texts(spark, data_dir))


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks a benchmark item and, if so, which one."""
    docs = load_texts(spark, data_dir)
    return flag_contaminated(
        docs, find_leaks(docs, load_table(spark, data_dir, "benchmark"))
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token shards, read them back, and summarize each one."""
    shard_dir = new_scratch_path(spark, "tokens")
    docs = load_table(spark, data_dir, "documents")
    index = token_shards.write_token_shards(
        docs, shard_dir, BYTE_BPE_FILE, END_OF_DOCUMENT_ID
    )
    return token_shards.read_tokens(index, shard_dir).select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, whether it exceeds the token limit, and how much of it fits."""
    return count_tokens(load_texts(spark, data_dir), BYTE_BPE_FILE).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(F.lit(TOKEN_LIMIT)).alias("chars_within_limit"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    return rank_documents(
        load_texts(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(load_texts(spark, data_dir))
    normalized = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\t-\r]", " ")
    )
    digest = F.sha2(normalized, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model, excluding held-out documents."""
    return fit_language_model(
        load_table(spark, data_dir, "documents").filter(~is_held_out())
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality rule ensemble on labelled documents, excluding held-out ones."""
    labels = load_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_rules(load_texts(spark, data_dir), labels)
