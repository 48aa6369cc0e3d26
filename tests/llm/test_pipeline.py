import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from rostersift.llm.queries import PIECE_MODEL_FILE
from rostersift.llm.tokenizer_files import read_tokenizer_file
from rostersift.sources.scratch import materialize
from tests.llm.support import create_documents_df, random_words
from tests.support.frames import read_rows

CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "statistics",
    "lang_pred",
    "row",
    "kept",
    "count",
    "text_hash",
]
BENCHMARK_ITEM = " ".join(random_words(20, -1))


def generate_text(seed):
    return " ".join(random_words(60, seed)) + "."


# Synthetic documents keyed by ID. Those that must be dropped are grouped by the responsible stage.
CLEAN_DOCS = {doc_id: generate_text(doc_id + 10) for doc_id in range(60)}
DROPPED_DOCS_BY_STAGE = {
    "quality": {
        100 + n: generate_text(100 + n).replace(" ", "### ") for n in range(40)
    },
    "language": {
        200: generate_text(200).translate(
            {code: code + 0x3CF for code in range(97, 123)}
        )
    },
    "near_duplicates": {300: CLEAN_DOCS[0], 301: f"{CLEAN_DOCS[1][:-1]} morely."},
    "decontamination": {400: f"{BENCHMARK_ITEM} {generate_text(400)}"},
    "sentence_pieces": {},
}
BLANK_DOCS = {500: None, 501: ""}


@pytest.fixture
def tables():
    texts = (
        CLEAN_DOCS
        | BLANK_DOCS
        | {
            doc_id: text
            for docs in DROPPED_DOCS_BY_STAGE.values()
            for doc_id, text in docs.items()
        }
    )
    rows = [
        {"text": text, "doc_id": doc_id, "lang": None if doc_id == 200 else "xx"}
        | dict.fromkeys(CONFLICTING_COLUMNS, "stays")
        for doc_id, text in [*texts.items(), (5, CLEAN_DOCS[5])]
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS)}
        for doc_id in CLEAN_DOCS | DROPPED_DOCS_BY_STAGE["quality"]
    ]
    return {
        "documents": rows,
        "labels": labels,
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }


def test_each_stage_drops_only_expected_documents(spark, tmp_path, tables):
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    remaining_ids = {row["doc_id"] for row in tables["documents"]}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        previous_ids = remaining_ids
        remaining_ids = {row.doc_id for row in docs.collect()}
        assert previous_ids - remaining_ids - set(BLANK_DOCS) == set(
            DROPPED_DOCS_BY_STAGE[name]
        )

    library = SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL_FILE))
    rows = docs.orderBy("doc_id").collect()
    assert [(row.doc_id, library.decode(row.ids)) for row in rows] == list(
        CLEAN_DOCS.items()
    )
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"stays"}


def test_drops_unknown_languages_in_known_script(spark, sample_dir):
    # Synthetic Italian and Dutch sentences, plus random letters.
    unknown_language_texts = [
        "Ieri sera siamo andati al mercato con gli amici per comprare frutta fresca",
        "Gisteravond zijn we met onze vrienden naar de markt gegaan om vers fruit te kopen",
        generate_text(0),
    ]
    known_language_texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    docs = create_documents_df(spark, [*known_language_texts, *unknown_language_texts])
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, sample_dir)
    assert {row.doc_id for row in filtered_df.collect()} == set(
        range(len(known_language_texts))
    )


def test_empty_input_returns_no_rows(spark, tmp_path, tables):
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows)[:0], tmp_path / f"{name}.parquet")
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert result_df.columns[-3:] == ["ids", "n_tokens", "round_trip"]
    assert result_df.isEmpty()


def test_processes_long_texts_without_truncation(spark, tmp_path, tables):
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    words = " ".join(CLEAN_DOCS.values()).split()
    long_text, other_text = (
        " ".join(random.Random(seed).choices(words, k=50_000)) for seed in (0, 1)
    )
    conflicting_columns = dict.fromkeys(
        ["ids", "n_tokens", "round_trip", "familiarity"], "given"
    )
    docs = create_documents_df(
        spark,
        [long_text, f"{long_text} morely.", f"{other_text} {BENCHMARK_ITEM}"],
        **conflicting_columns,
    )
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)

    library = SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL_FILE))
    (row,) = docs.collect()
    assert (row.doc_id, row.familiarity, row.round_trip) == (0, "given", True)
    assert (row.ids, row.n_tokens) == (library.encode(long_text), len(row.ids))
