"""Passage-level deduplication using difference-cover anchors.

Only anchors are hashed and shuffled. For 20-word windows, these are the 8-grams at 4 of every 13
positions. An anchor's context (``reach``) is the span of all windows that contain it. Matching
anchors are extended in two passes:

1. To the full context, whose hash is shuffled with the anchor. If an earlier anchor has the same
   context, all its windows are duplicates. This resolves copies and the interior of long passages.
2. Window by window, where matching anchors differ in context, since a match ends somewhere in it.

Each occurrence is compared only with its neighbour in sort order, so no pairs are generated. Before
the shuffle, each slice of texts resolves its own duplicates and leaves at most two unresolved rows
per anchor, which prevents skew when most documents share a passage.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersift.llm import arrays, tasks
from rostersift.llm.difference_cover import Cover, HashedWords
from rostersift.llm.tasks import Batches
from rostersift.operators.keyed import skew_join
from rostersift.sources.scratch import materialize

WINDOW_WORDS = 20

# Status of an occurrence: not yet classified, a duplicate of an earlier occurrence, or a match
# with another occurrence whose context differs.
_UNSEEN, _REPEAT, _DIVERGES = range(3)
_OCCURRENCE_SCHEMA = (
    "run long, reach long, doc_id long, variant int, at int, verdict byte"
)
_REMOVAL_RESULT_SCHEMA = """text string, n_words long, n_removed long,
    removed_spans array<struct<start: int, stop: int>>"""
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class _HashedNgrams(NamedTuple):
    """Hashed word n-grams, ordered by ``row`` and start position (``at``)."""

    run: np.ndarray
    reach: np.ndarray
    row: np.ndarray
    at: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier.

    Occurrences are ordered by doc_id, then by start position, so the first one is kept. Duplicates
    are detected on the original input. Words are split on ASCII whitespace and compared without
    normalization, using two 64-bit hashes per window.

    Returns the rows of ``docs`` with only those words removed from ``text``, and adds n_words,
    n_removed and removed_spans (zero-based word ranges, ``stop`` exclusive). A word is removed
    together with its trailing whitespace. Existing columns with these three names are overwritten;
    all others pass through regardless of name.

    Null text stays null and has zero words. Text shorter than a window is unchanged, and long text
    is searched in full. A null doc_id sorts first. Rows with the same doc_id and text count as one
    document and get the same result; different texts with the same doc_id are ordered by hash.
    Empty input returns no rows.
    """
    cover = Cover(window_words)
    extra_columns = [name for name in docs.columns if name not in ("doc_id", "text")]
    texts = docs.select(
        _document_key(F.col("doc_id").cast("long"), F.hash("text")),
        "text",
        *(
            docs[f"`{name}`"].alias(f"other_{index}")
            for index, name in enumerate(extra_columns)
        ),
    )
    spans = _find_repeated_spans(texts.select("document", "text"), cover)
    result = tasks.make_arrow_udf(_remove_spans_in_batches, _REMOVAL_RESULT_SCHEMA)(
        tasks.sanitize_text(), "spans"
    )
    deduplicated = skew_join(texts, spans, ["document"], "left").withColumn(
        "cut", result
    )
    columns = dict.fromkeys(docs.columns) | {
        **{name: F.col(f"other_{index}") for index, name in enumerate(extra_columns)},
        "doc_id": F.col("document.doc_id"),
        "text": F.when(F.isnotnull("text"), F.col("cut.text")),
        **{
            name: F.col("cut")[name]
            for name in ("n_words", "n_removed", "removed_spans")
        },
    }
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _find_repeated_spans(texts: DataFrame, cover: Cover) -> DataFrame:
    """Return the repeated word ``spans`` of each affected ``document``. Spans may overlap."""
    status, position = F.col("verdict"), F.col("at")

    def make_span(start: Column) -> Column:
        return F.struct(
            start.alias("start"), (position + cover.window_words).alias("stop")
        )

    context_span = make_span(F.greatest(position - (cover.period - 1), F.lit(0)))
    by_document = _classify_ngrams(texts, partial(_hash_anchors, cover)).groupBy(
        "document"
    )
    anchor_matches = by_document.agg(
        F.collect_list(F.when(status == _REPEAT, context_span)).alias("settled"),
        F.collect_list(F.when(status == _DIVERGES, context_span)).alias("unsettled"),
    )
    anchor_matches = materialize(anchor_matches, "shared-anchors")

    unresolved = anchor_matches.filter(F.size("unsettled") > 0).drop("settled")
    windows = _classify_ngrams(
        skew_join(texts, unresolved, ["document"]), partial(_hash_windows, cover)
    )
    window_spans = windows.filter(status == _REPEAT).select(
        "document", F.array(make_span(position))
    )
    spans = anchor_matches.select("document", "settled").union(window_spans)
    return spans.groupBy("document").agg(
        F.flatten(F.collect_list("settled")).alias("spans")
    )


def _classify_ngrams(
    texts: DataFrame, hash_ngrams: Callable[[pa.RecordBatch], _HashedNgrams]
) -> DataFrame:
    """Return the ``document``, position and ``verdict`` of each duplicate or diverging n-gram."""

    def find_occurrences(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in tasks.iter_text_slices(batch["text"]):
                docs = _deduplicate_and_sort(batch[row_slice])
                yield _classify_ngrams_locally(docs, hash_ngrams(docs))
            pa.default_memory_pool().release_unused()

    flattened = (
        texts.withColumn("text", tasks.sanitize_text())
        .select("*", "document.*")
        .drop("document")
    )
    status = F.col("verdict")
    location = F.struct("doc_id", "variant", "at")
    # Locally classified rows need not be co-located, so spread them evenly across partitions.
    partition_key = F.when(status == _UNSEEN, F.col("run")).otherwise(
        F.xxhash64(location)
    )
    ngram_window = Window.partitionBy("run").orderBy("reach", "doc_id", "variant", "at")
    full_frame = ngram_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context = F.col("reach")
    prev_context = F.lag("reach").over(ngram_window)
    final_status = (
        F.when(status != _UNSEEN, status)
        .when(
            prev_context == context,
            F.when(F.lag(location).over(ngram_window) != location, _REPEAT),
        )
        .when(
            prev_context.isNotNull() | (F.max(context).over(full_frame) != context),
            _DIVERGES,
        )
    )
    return (
        tasks.map_batches(flattened, find_occurrences, _OCCURRENCE_SCHEMA)
        .withColumn("run", partition_key)
        .repartition("run")
        .withColumn("verdict", final_status)
        .filter(status.isNotNull())
        .select(_document_key(F.col("doc_id"), F.col("variant")), "at", "verdict")
    )


def _document_key(doc_id: Column, variant: Column) -> Column:
    return F.struct(doc_id.alias("doc_id"), variant.alias("variant")).alias("document")


def _deduplicate_and_sort(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate and sort documents by (doc_id, variant), with null ids first."""
    keys = enumerate(zip(docs["doc_id"].to_pylist(), docs["variant"].to_pylist()))
    row_by_key = {
        (doc_id is not None, doc_id, variant): row for row, (doc_id, variant) in keys
    }
    return docs.take([row_by_key[key] for key in sorted(row_by_key)])


def _hash_anchors(cover: Cover, docs: pa.RecordBatch) -> _HashedNgrams:
    words = HashedWords(docs["text"])
    rows, positions = words.starts(cover.anchor_words, cover.window_words)
    is_anchor = cover.is_anchor(positions)
    rows = rows[is_anchor]
    positions = positions[is_anchor]
    starts = words.offsets[rows] + positions
    prefix_lengths = np.minimum(positions, cover.period - 1)
    stops = np.minimum(starts + cover.window_words, words.offsets[rows + 1])
    # Text boundaries can truncate a context, so its hash includes the anchor's offset within it.
    context_hashes = words.hash(starts - prefix_lengths, stops) + prefix_lengths
    return _HashedNgrams(
        words.hash(starts, starts + cover.anchor_words), context_hashes, rows, positions
    )


def _hash_windows(cover: Cover, docs: pa.RecordBatch) -> _HashedNgrams:
    """Hash each window in the ``unsettled`` spans, using its first half for the second hash."""
    words = HashedWords(docs["text"])
    width = cover.window_words
    covered_cumsum = arrays.lengths_to_offsets(
        _build_span_mask(docs["unsettled"], words.offsets)
    )
    rows, positions = words.starts(width, width)
    starts = words.offsets[rows] + positions
    is_covered = covered_cumsum[starts + width] - covered_cumsum[starts] == width
    starts = starts[is_covered]
    hashes = (words.hash(starts, starts + length) for length in (width, width // 2))
    return _HashedNgrams(*hashes, rows[is_covered], positions[is_covered])


def _classify_ngrams_locally(
    docs: pa.RecordBatch, ngrams: _HashedNgrams
) -> pa.RecordBatch:
    """Classify n-grams within one slice, before the shuffle.

    The first two distinct contexts of each n-gram stay ``_UNSEEN``, which is all other slices need.
    """
    order = np.lexsort((ngrams.reach, ngrams.run))
    hashes, contexts, rows, positions = (column[order] for column in ngrams)
    statuses = np.full(len(hashes), _UNSEEN, np.int8)
    statuses[1:][
        (hashes[1:] == hashes[:-1]) & (contexts[1:] == contexts[:-1])
    ] = _REPEAT
    first_indices = np.flatnonzero(statuses == _UNSEEN)
    statuses[
        first_indices[2:][hashes[first_indices[2:]] == hashes[first_indices[:-2]]]
    ] = _DIVERGES
    key_columns = {name: docs[name].take(rows) for name in ("doc_id", "variant")}
    positions = positions.astype(np.int32)
    return pa.record_batch(
        {
            "run": hashes,
            "reach": contexts,
            **key_columns,
            "at": positions,
            "verdict": statuses,
        }
    )


def _build_span_mask(spans: pa.ListArray, word_offsets: np.ndarray) -> np.ndarray:
    """Return a mask over the flattened words of all texts, true where a span covers the word."""
    counts = pc.fill_null(spans.value_lengths(), 0).to_numpy()
    doc_starts = np.repeat(word_offsets[:-1], counts)
    doc_stops = np.repeat(word_offsets[1:], counts)
    start_counts, stop_counts = (
        np.bincount(
            np.minimum(doc_starts + bound.to_numpy(), doc_stops),
            minlength=word_offsets[-1] + 1,
        )
        for bound in spans.flatten().flatten()
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for row_slice in tasks.iter_text_slices(texts):
            yield _remove_spans(texts[row_slice], spans[row_slice])
        pa.default_memory_pool().release_unused()


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    data, offsets = arrays.flat_bytes(texts)
    word_starts, _ = _find_true_runs(~_IS_SPACE[data], offsets)
    word_offsets = np.searchsorted(word_starts, offsets)
    starts, stops = _find_true_runs(_build_span_mask(spans, word_offsets), word_offsets)
    span_offsets = np.searchsorted(starts, word_offsets)
    rows = arrays.offsets_to_run_ids(span_offsets)

    byte_starts = word_starts[starts]
    sizes = (
        np.minimum(np.append(word_starts, len(data))[stops], offsets[rows + 1])
        - byte_starts
    )
    output_data = np.delete(data, arrays.expand_ranges(byte_starts, sizes))
    output_offsets = offsets - arrays.lengths_to_offsets(sizes)[span_offsets]
    bounds = {"start": starts - word_offsets[rows], "stop": stops - word_offsets[rows]}
    removed = tasks.struct_array(
        {name: values.astype(np.int32) for name, values in bounds.items()}
    )
    return tasks.struct_array(
        {
            "text": arrays.binary_array(output_data, output_offsets).view(pa.string()),
            "n_words": np.diff(word_offsets),
            "n_removed": np.diff(
                arrays.lengths_to_offsets(stops - starts)[span_offsets]
            ),
            "removed_spans": arrays.list_array(removed, span_offsets),
        }
    )


def _find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
