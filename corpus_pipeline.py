"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the data folder, which contains
the training data and the benchmark. Every stage except the last preserves its input columns.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersift.llm.decontamination import drop_contaminated, find_leaks
from rostersift.llm.driver_memory import lean_driver
from rostersift.llm.language import (
    UNDETERMINED,
    fit_familiarity_floors,
    identify_languages,
    is_familiar,
)
from rostersift.llm.near_duplicates import drop_near_duplicates
from rostersift.llm.quality import score_quality
from rostersift.llm.queries import (
    PIECE_MODEL_FILE,
    train_language_model,
    train_quality_model,
)
from rostersift.llm.sentence_pieces import encode_pieces
from rostersift.llm.tables import is_held_out, load_table
from rostersift.operators.spreading import ensure_min_partitions
from rostersift.session import build_session
from rostersift.sources.scratch import materialize, scratch_scope

# Low enough to accept short texts whose words occur in several languages. Unseen scripts score near 0.
MIN_LANGUAGE_SCORE = 0.25


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null text is scored as an empty string."""
    with lean_driver(spark):
        model = train_quality_model(spark, sf_dir)
    return _filter_by_text(
        docs, lambda texts: score_quality(texts, model), F.col("predicted") == 1
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is in a language unknown to the model."""
    with lean_driver(spark):
        model = train_language_model(spark, sf_dir)
    held_out = load_table(spark, sf_dir, "documents").filter(is_held_out())
    with lean_driver(spark):
        thresholds = fit_familiarity_floors(held_out, model)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _filter_by_text(
        docs,
        lambda texts: identify_languages(texts, model, with_familiarity=True),
        is_known & is_familiar(thresholds),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest doc_id per near-duplicate cluster.

    Texts that are null or contain no words are never treated as duplicates.
    """
    with lean_driver(spark):
        return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and empty texts never match."""
    with lean_driver(spark):
        return drop_contaminated(
            docs, find_leaks(docs, load_table(spark, sf_dir, "benchmark"))
        )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with its SentencePiece ids, n_tokens and round_trip."""
    return encode_pieces(docs, PIECE_MODEL_FILE).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all documents through ``STAGES``, materializing each stage's output as Parquet.

    Each stage's operator defines how edge cases are handled. Extra columns pass through, unless
    named like one of the three that the last stage sets. An empty input produces an empty result.
    """
    docs = ensure_min_partitions(load_table(spark, sf_dir, "documents"))
    with scratch_scope(spark) as persist_result:
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            write_stage = persist_result if stage_number == len(STAGES) else materialize
            docs = write_stage(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the result. The output folder must not already exist."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


def _filter_by_text(
    docs: DataFrame, scorer: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Score the text and filter on ``condition``, packing rows in a struct to avoid column collisions."""
    return (
        scorer(docs.select("text", F.struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )


if __name__ == "__main__":
    main()
