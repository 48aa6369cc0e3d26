"""Near-duplicate detection with circulant MinHash, LSH banding and exact Jaccard verification.

Documents that share an LSH bucket are candidates. A bucket may hold a third of the corpus, so its
pairs are never enumerated:

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Each bucket gets a pivot, and each document is verified against its most likely pivot. This
   connects most groups, however large, with one comparison per document.
3. Buckets whose members now belong to a single group are resolved. Members of the remaining
   buckets are passed to ``group_links``, which finds all remaining links between their groups.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.llm import arrays
from rostersift.llm.group_links import links_between_groups
from rostersift.llm.shingles import (
    MinHashSettings,
    compute_band_keys,
    build_shingle_sets,
)
from rostersift.llm.tasks import (
    SLICE_BYTES,
    make_arrow_udf,
    map_texts,
    struct_array,
    sanitize_text,
)
from rostersift.operators.components import connected_components
from rostersift.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    skew_join,
    top_per_key,
)
from rostersift.sources.scratch import materialize, scratch_scope


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each input row (doc_id, text).

    Documents are linked if their shingle sets meet the similarity threshold. component_id is the
    smallest doc_id in the connected component, and that document is kept. Every link is verified
    on the full sets, with each shingle represented by its 64-bit hash.

    Null, empty and blank texts have no shingles and no links. Texts are never truncated. Rows that
    share a doc_id are treated as one document with the links of all their texts, and each row gets
    a result. A row with a null doc_id has no links and no component_id, and is kept. Other columns
    are ignored. An empty input gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with scratch_scope(docs.sparkSession) as persist_result:
        sketches = docs.select("doc_id", _compute_sketch(settings).alias("sketch"))
        sketches = materialize(sketches.select("doc_id", "sketch.*"), "sketches")
        linkable = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
        unique_sets = linkable.groupBy("fingerprint", "buckets").agg(
            F.min("doc_id").alias("doc_id")
        )

        members = materialize(_shared_buckets(unique_sets), "bucket-members")
        texts = materialize(_get_member_texts(docs, members), "candidate-texts")
        links = _exact_duplicate_links(linkable).union(
            _verify_pairs(_pivot_pairs(members), texts, settings)
        )
        groups = connected_components(links)

        unresolved = materialize(
            _filter_mixed_buckets(_with_group(members, groups)), "unsettled"
        )
        unresolved = skew_join(texts, broadcast_if_small(unresolved), ["doc_id"])
        merged = connected_components(links_between_groups(unresolved, settings))

        merged = merged.select(F.col("node").alias("group"), "component")
        grouped = _with_group(sketches.select("doc_id", "n_shingles"), groups)
        component_id = F.coalesce("component", "group")
        result = skew_join(grouped, merged, ["group"], "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return persist_result(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Deduplicate to one row per ``near_duplicate_groups`` group, preserving all columns.

    If several rows share the kept doc_id, keep the one whose text sorts first.
    """
    affected = (
        near_duplicate_groups(docs, settings)
        .filter(F.isnotnull("doc_id"))
        .groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    affected = materialize(affected, "affected-ids")
    unaffected = docs.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = broadcast_if_small(affected.filter("kept").select("doc_id"))
    # Pack each row into a struct so that input columns cannot collide with temporary columns.
    duplicates = docs.join(duplicate_ids, "doc_id", "left_semi").select(
        F.struct("*").alias("row")
    )
    deduplicated = first_per_key(duplicates, ["row.doc_id"], "row.text").select("row.*")
    return unaffected.union(deduplicated).to(docs.schema)


def _compute_sketch(settings: MinHashSettings) -> Column:
    def build_sketches(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, settings.shingle_words)
        offsets = settings.bands * np.arange(len(sets) + 1)
        return struct_array(
            {
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "buckets": arrays.list_array(
                    compute_band_keys(sets, settings).ravel(), offsets
                ),
            }
        )

    return map_texts(
        build_sketches, "n_shingles long, fingerprint binary, buckets array<long>"
    )


def _exact_duplicate_links(sketches: DataFrame) -> DataFrame:
    representatives = (
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("neighbour"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    nodes = sketches.select("fingerprint", F.col("doc_id").alias("node"))
    return skew_join(nodes, representatives, ["fingerprint"]).select(
        "node", "neighbour"
    )


def _shared_buckets(unique_sets: DataFrame) -> DataFrame:
    """Return bucket, doc_id and bucket_size for buckets with more than one member."""
    entries = unique_sets.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    return skew_join(entries, sizes.filter(F.col("bucket_size") > 1), ["bucket"])


def _get_member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    ids = broadcast_if_small(
        materialize(members.select("doc_id").distinct(), "candidate-ids")
    )
    member_docs = skew_join(docs, ids, ["doc_id"], "left_semi")
    return member_docs.select("doc_id", sanitize_text().alias("text")).distinct()


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each document (node) with the pivot (neighbour) it shares the most buckets with.

    A bucket's pivot is the member with the largest total bucket size. Among edited copies, this is
    the one closest to the original, and hence to all the others.
    """
    weights = members.groupBy("doc_id").agg(F.sum("bucket_size").alias("weight"))
    weighted = materialize(skew_join(members, weights, ["doc_id"]), "weighted-members")
    pivots = top_per_key(weighted, ["bucket"], [F.desc("weight"), "doc_id"], 1)
    pairs = (
        skew_join(
            members,
            pivots.select("bucket", F.col("doc_id").alias("neighbour")),
            ["bucket"],
        )
        .filter(F.col("doc_id") != F.col("neighbour"))
        .groupBy(F.col("doc_id").alias("node"), "neighbour")
        .count()
    )
    best_pairs = top_per_key(pairs, ["node"], [F.desc("count"), "neighbour"], 1)
    return best_pairs.select("node", "neighbour")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""

    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        results = []
        sizes = pc.binary_length(left).to_numpy() + pc.binary_length(right).to_numpy()
        for chunk in arrays.slice_by_size(sizes, SLICE_BYTES):
            sets = (
                build_shingle_sets(side[chunk], settings.shingle_words)
                for side in (left, right)
            )
            for set_a, set_b in zip(*sets):
                overlap = len(np.intersect1d(set_a, set_b, assume_unique=True))
                results.append(
                    overlap > 0
                    and settings.is_similar(overlap, len(set_a) + len(set_b))
                )
        return pa.array(results, pa.bool_())

    for join_key in ("neighbour", "node"):
        pairs = skew_join(pairs, texts.toDF(join_key, f"{join_key}_text"), [join_key])
    is_link = make_arrow_udf(are_similar, "boolean")("node_text", "neighbour_text")
    return pairs.filter(is_link).select("node", "neighbour")


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = skew_join(
        df, groups.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return labelled.withColumn("group", F.coalesce("component", "doc_id")).drop(
        "component"
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return doc_id and group for documents that share a bucket with another group."""
    buckets = members.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_mixed")
    )
    mixed = skew_join(members, buckets.filter("is_mixed"), ["bucket"], "left_semi")
    return mixed.select("doc_id", "group").distinct()
