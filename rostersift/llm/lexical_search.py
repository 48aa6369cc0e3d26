"""Exact batch BM25 ranking of all documents for many items, using a dual-tree search.

A score is the inner product of an item's term weights and a document's saturated term frequencies.
Texts are read once and never shuffled: each is reduced to its counts of the items' query terms.
Each task builds trees of its documents and traverses them together with the broadcast item tree.

A small pilot sample of the documents is searched first. Its k-th best scores become the initial
thresholds for the remaining documents, so tasks prune from the start and return few rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.llm import arrays, tasks
from rostersift.llm.arrays import Words
from rostersift.llm.dual_tree import Node, Search, SparseRows, build_tree
from rostersift.llm.tasks import Batches
from rostersift.operators.keyed import top_per_key
from rostersift.operators.ordered import with_window_columns, hot_key_blocks
from rostersift.sources.scratch import materialize, scratch_scope

# Bytes of item text per broadcast block. A block may exceed this by at most one item.
BLOCK_BYTES = 2**22
# The pilot search samples one in every PILOT_SHARE documents.
PILOT_SHARE = 32
# Approximate number of (document, term) counts that a task buffers for each tree it builds.
TREE_COUNTS = 2**18

# Byte lookup table: lowercase A-Z, map non-alphanumeric ASCII to a space, and keep other bytes.
_SPACED = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_TERM_BYTES = np.frombuffer(_SPACED.lower(), np.uint8)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so that scores and ties are reproducible across machines.

    ``k1_tenths`` controls term frequency saturation, and ``b_percent`` controls document length
    normalization.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the inverse document frequency of each term, in thousandths."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int32
        )

    def saturations(
        self, counts: SparseRows, lengths: list[int], n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return the saturated, length-normalized term frequencies, in millionths."""
        b = self.b_percent
        norms = np.array(
            [100 - b + b * length * n_docs // n_terms for length in lengths], np.int64
        )
        term_freqs = counts.values.astype(np.int64)
        damping = self.k1_tenths * np.repeat(norms, np.diff(counts.offsets))
        return (10**9 * term_freqs // (1000 * term_freqs + damping)).astype(np.int32)


@dataclass(frozen=True)
class _Block:
    """A block of items with the search parameters and corpus statistics that tasks need."""

    item_ids: pa.Array
    tree: Node
    scoring: Bm25
    n_docs: int
    n_terms: int
    k: int


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    scoring: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``k`` highest-scoring documents (doc_id, text) for each item (item_id, text).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    distinct term in an item counts once. Returns item_id, rank (1-based), doc_id and score. Only
    positive scores are ranked, and ties are broken by ascending doc_id, nulls first.

    The corpus is scanned once per ``block_bytes`` of item text. Statistics are computed over all
    documents, and texts are never truncated.

    Null and empty texts have no terms: such items have no matches, and such documents are excluded
    from both results and statistics. ``docs`` is not deduplicated. Duplicate items count once, and
    different texts with the same item_id are ranked separately. Other columns are ignored. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    texts = docs.select("doc_id", tasks.sanitize_text().alias("text"))
    with scratch_scope(docs.sparkSession) as persist_result:
        rankings = []
        for block in _item_blocks(items, block_bytes):
            with scratch_scope(docs.sparkSession):
                rankings.append(
                    persist_result(_rank_block(texts, block, k, scoring), "ranking")
                )
    return reduce(DataFrame.union, rankings)


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Deduplicate the items and yield them in blocks. Always yields at least one block."""
    items = items.select(
        "item_id", tasks.sanitize_text().alias("text"), F.lit(0).alias("all")
    )
    items = materialize(items.distinct(), "items")
    order = [F.xxhash64("text"), F.col("item_id")]
    size = F.octet_length("text") + 1
    boundaries = hot_key_blocks(items, ["all"], order)
    cumulative = with_window_columns(
        items, ["all"], order, boundaries, totals={"so_far": size}
    )
    block_id = F.floor((F.col("so_far") - size) / block_bytes).alias("block")
    blocks = materialize(cumulative.select("item_id", "text", block_id), "item-blocks")
    for block_id in sorted(blocks.agg(F.collect_set("block")).first()[0]) or [0]:
        yield blocks.filter(F.col("block") == block_id)


def _rank_block(texts: DataFrame, items: DataFrame, k: int, scoring: Bm25) -> DataFrame:
    item_ids, item_texts, _ = (
        column.combine_chunks() for column in items.toArrow().columns
    )
    item_terms = _tokenize_terms(item_texts)
    vocabulary = item_terms.distinct
    term_counts = materialize(_term_counts(texts, vocabulary), "term-counts")

    n_docs, n_terms = term_counts.agg(F.count("*"), F.sum("length")).first()
    doc_freqs = (
        term_counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    weights = scoring.weights(_to_dense_array(doc_freqs, len(vocabulary), 0), n_docs)
    queries = _count_terms(item_terms, vocabulary)
    tree = (
        build_tree(queries._replace(values=weights[queries.terms]))
        if len(item_ids)
        else None
    )
    block = _Block(item_ids, tree, scoring, n_docs, n_terms, k)

    item_type, doc_type = (df.dtypes[0][1] for df in (items, texts))
    schema = f"item long, item_id {item_type}, doc_id {doc_type}, score long"
    candidates = term_counts.filter(F.size("terms") > 0)
    is_pilot = F.pmod(F.xxhash64("doc_id"), F.lit(PILOT_SHARE)) == 0
    pilot = _search(candidates.filter(is_pilot), block, np.ones(len(item_ids)), schema)
    pilot = materialize(_best(pilot, k), "pilot")
    min_scores = _to_dense_array(
        pilot.filter(F.col("ordinal") == k).select("item", "score"), len(item_ids), 1
    )
    hits = _search(candidates.filter(~is_pilot), block, min_scores, schema).union(
        pilot.drop("ordinal")
    )
    return _best(hits, k).select(
        "item_id", F.col("ordinal").alias("rank"), "doc_id", "score"
    )


def _best(hits: DataFrame, k: int) -> DataFrame:
    return top_per_key(hits, ["item"], [F.desc("score"), "doc_id"], k)


def _to_dense_array(pairs: DataFrame, size: int, default: int) -> np.ndarray:
    """Collect (index, value) rows into a dense array over a block's terms or items."""
    indices, values = (column.to_numpy() for column in pairs.toArrow().columns)
    array = np.full(size, default, np.int64)
    array[indices] = values
    return array


def _term_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the length in terms and the in-vocabulary term counts of each document with terms."""
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_slice(text_slice: pa.Array) -> pa.StructArray:
        words = _tokenize_terms(text_slice)
        terms, counts, offsets = _count_terms(words, vocab_broadcast.value)
        return tasks.struct_array(
            {
                "length": np.diff(words.offsets),
                "terms": arrays.list_array(terms, offsets),
                "counts": arrays.list_array(counts, offsets),
            }
        )

    term_stats = tasks.map_texts(
        count_slice, "length long, terms array<int>, counts array<int>"
    )
    # Expand with a generator, since filtering on a field of the UDF's result would run it twice.
    return texts.select("doc_id", F.inline(F.array(term_stats))).filter(
        F.col("length") > 0
    )


def _tokenize_terms(texts: pa.Array) -> Words:
    data, offsets = arrays.flat_bytes(texts)
    return Words.split(
        arrays.binary_array(_TERM_BYTES[data], offsets).view(pa.string())
    )


def _count_terms(words: Words, vocabulary: pa.Array) -> SparseRows:
    term_ids = pc.fill_null(pc.index_in(words.distinct, vocabulary), -1).to_numpy()[
        words.codes
    ]
    pairs = (arrays.offsets_to_run_ids(words.offsets) << 32 | term_ids)[term_ids >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    offsets = np.searchsorted(pairs >> 32, np.arange(len(words.offsets)))
    return SparseRows(pairs.astype(np.int32), counts.astype(np.int32), offsets)


def _search(
    candidates: DataFrame, block: _Block, min_scores: np.ndarray, schema: str
) -> DataFrame:
    """Return up to ``k`` hits per item from each document tree, including all in the final top k."""
    search_broadcast = candidates.sparkSession.sparkContext.broadcast(
        (block, min_scores)
    )

    def search_partition(batches: Batches) -> Batches:
        block, min_scores = search_broadcast.value
        search = Search(block.tree, min_scores, block.k)
        for docs in _tree_batches(batches):
            items, rows, scores = search.run(build_tree(_document_vectors(docs, block)))
            id_ranks = np.argsort(
                pc.sort_indices(docs["doc_id"], null_placement="at_start")
            )
            order = np.lexsort((id_ranks[rows], -scores, items))
            exceeds_k = np.zeros(len(order), bool)
            exceeds_k[block.k :] = items[order[block.k :]] == items[order[: -block.k]]
            items, rows, scores = (
                array[order[~exceeds_k]] for array in (items, rows, scores)
            )
            ids = {
                "item_id": block.item_ids.take(items),
                "doc_id": docs["doc_id"].take(rows),
            }
            yield pa.record_batch({"item": items, **ids, "score": scores})

    return tasks.map_batches(candidates, search_partition, schema)


def _tree_batches(batches: Batches) -> Batches:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch["terms"].flatten())
        if size >= TREE_COUNTS:
            yield pa.concat_batches(buffer)
            buffer, size = [], 0
    if size:
        yield pa.concat_batches(buffer)


def _document_vectors(docs: pa.RecordBatch, block: _Block) -> SparseRows:
    terms, counts = (docs[name].flatten().to_numpy() for name in ("terms", "counts"))
    rows = SparseRows(
        terms,
        counts,
        arrays.lengths_to_offsets(docs["terms"].value_lengths().to_numpy()),
    )
    lengths = docs["length"].to_pylist()
    saturations = block.scoring.saturations(rows, lengths, block.n_docs, block.n_terms)
    return rows._replace(values=saturations)
