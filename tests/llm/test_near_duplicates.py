import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rostersift.llm import group_links, queries
from rostersift.llm.group_links import links_between_groups
from rostersift.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from rostersift.llm.shingles import (
    MinHashSettings,
    build_shingle_sets,
    compute_signature,
)
from rostersift.operators.keyed import MAX_BROADCAST_ROWS_SETTING
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    random_words,
)
from tests.support.frames import to_multiset, read_rows, settings


def reference_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_near_duplicates(texts):
    shingle_sets = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair
        for doc_ids in inverted_index.values()
        for pair in itertools.combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 7 * n >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    labels = label_connected_components(texts, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], doc_id == labels[doc_id])
        for doc_id in texts
    ]


def apply_random_edits(words, num_edits, seed):
    words = words.copy()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def generate_adversarial_texts():
    """Generate synthetic texts that pivot comparisons alone cannot group correctly."""
    base_words, chain_words, passage, short_words = (
        random_words(n, n) for n in (120, 400, 60, 13)
    )
    texts = [apply_random_edits(base_words, 2, seed) for seed in range(80)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 13)]
    texts += [" ".join(passage + random_words(9 + n % 20, 1000 + n)) for n in range(80)]
    texts += [
        " ".join(words)
        for words in (
            short_words[:7],
            short_words[:8],
            short_words[8:12],
            short_words[8:13],
        )
    ]
    texts += [texts[0].upper()] * 50
    random.Random(0).shuffle(texts)
    return texts


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        reference_near_duplicates(texts)
    )


def test_adversarial_and_edge_case_groups_match_brute_force_without_broadcast(spark):
    texts = [
        *generate_adversarial_texts(),
        *EDGE_CASE_TEXTS,
        None,
        "É\va",
        "é a",
        "É A",
        LONG_TEXT,
        f"{LONG_TEXT} more",
    ]
    docs = create_documents_df(spark, texts, kept="clash", group=1, bucket=2, sketch=3)
    no_broadcast_conf = {
        MAX_BROADCAST_ROWS_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf):
        assert to_multiset(near_duplicate_groups(docs)) == to_multiset(
            reference_near_duplicates(dict(enumerate(texts)))
        )


def test_splitting_cells_into_many_tiles_preserves_connected_components(spark):
    texts = dict(enumerate(dict.fromkeys(generate_adversarial_texts())))
    docs = create_df(
        spark,
        f"{DOCUMENT_SCHEMA}, group long",
        [(n, text, n) for n, text in texts.items()],
    )
    edges = links_between_groups(docs, MinHashSettings(), block_bytes=30_000).collect()
    assert label_connected_components(texts, edges) == {
        row[0]: row[2] for row in reference_near_duplicates(texts)
    }


def test_prunes_documents_with_shared_passage_just_below_threshold(spark, monkeypatch):
    passage = random_words(60, 0)
    rows = [
        (n, " ".join(passage + random_words(10 + n % 5, n)), n) for n in range(1, 2000)
    ]
    original_tiles = group_links._tiles
    candidate_counts = []

    def tiles_spy(members, block_bytes):
        candidate_counts.append(members.count())
        return original_tiles(members, block_bytes)

    monkeypatch.setattr(group_links, "_tiles", tiles_spy)
    docs = create_df(spark, f"{DOCUMENT_SCHEMA}, group long", rows)
    assert links_between_groups(docs, MinHashSettings()).isEmpty()
    assert candidate_counts == [0]


def test_row_replication_scales_linearly_for_overlapping_chunks(spark, monkeypatch):
    original_tiles = group_links._tiles
    tiled_row_counts = []

    def tiles_spy(members, block_bytes):
        tiled_row_counts.append(original_tiles(members, block_bytes).count())
        return original_tiles(members, block_bytes)

    monkeypatch.setattr(group_links, "_tiles", tiles_spy)
    for num_chunks in (1000, 2000):
        words = random_words(15 * num_chunks + 100, num_chunks)
        starts = [*range(0, 15 * num_chunks, 15), 7505]
        rows = [
            (start, " ".join(words[start : start + 100]), start) for start in starts
        ]
        docs = create_df(spark, f"{DOCUMENT_SCHEMA}, group long", rows)
        edges = links_between_groups(
            docs, MinHashSettings(), block_bytes=2**16
        ).collect()
        merged = {
            node: label
            for node, label in label_connected_components(starts, edges).items()
            if node != label
        }
        assert merged == {7505: 7500, 7515: 7500}
    assert tiled_row_counts[1] < min(2.2 * tiled_row_counts[0], 4 * 2000)


def test_keeps_one_row_per_group_with_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (3, "b"),
        (None, "a"),
        (4, None),
        (5, None),
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, rows, row="stays", ordinal=7, kept="stays")
    docs = docs.select(docs.columns[::-1])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(1, "a"), (None, "a"), (4, None), (5, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_minhash_signatures_estimate_jaccard_similarity():
    words = random_words(700, 0)
    shingle_sets = build_shingle_sets(
        pa.array([" ".join(words[:600]), " ".join(words[100:])]), 1
    )
    left_signature, right_signature = (
        compute_signature(shingles, 2000, seed=0) for shingles in shingle_sets
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        500 / 700, abs=0.03
    )
