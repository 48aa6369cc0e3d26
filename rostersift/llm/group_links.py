"""Find all remaining links between near-duplicate groups exactly, without materializing pairs.

Most documents that share a bucket with another group only share boilerplate with it. Prefix
filtering (Chaudhuri, Ganti and Kaushik, 2006) prunes these in linear time: with shingles globally
ordered by ascending frequency, two similar sets must share a shingle in their prefixes, and must
have enough shingles remaining from that position (Xiao, Wang, Lin and Yu, 2008). Documents that
share such a shingle are assigned to the same cell and compared only within cells, tile by tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.llm import arrays
from rostersift.llm.shingles import (
    MinHashSettings,
    count_shared_shingles,
    build_shingle_sets,
)
from rostersift.llm.tasks import map_texts
from rostersift.operators.components import connected_components
from rostersift.operators.keyed import skew_join
from rostersift.sources.scratch import materialize

# A tile is a pair of blocks. Documents count as at least 2 KB, so a block holds up to about 512.
BLOCK_BYTES = 2**20
_LEAST_DOC_BYTES = 2 * 2**10
# Roughly one word plus a space. Used to estimate a text's size before it is fetched.
_BYTES_PER_SHINGLE = 7


def links_between_groups(
    docs: DataFrame, settings: MinHashSettings, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return edges (node, neighbour) between the groups of ``docs`` (doc_id, text, group) that give
    the same connected components as the similarity links between their documents.

    The cost is quadratic only when many groups are all nearly similar to each other. A chain, where
    each document is similar only to its neighbours, has linear cost regardless of its length.
    """
    docs = docs.withColumn("member", F.xxhash64("doc_id", "text"))
    prefixes = materialize(_shared_prefixes(docs, settings), "prefixes")
    prefixes = materialize(
        _apply_positional_filter(prefixes, settings), "promising-prefixes"
    )
    members = skew_join(docs, _assign_cells(prefixes, block_bytes), ["member"])
    members = materialize(
        members.select("cell", "group", "member", "text"), "cell-members"
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, settings)

    tiles = _tiles(members, block_bytes).groupBy("cell", "low_block", "high_block")
    return tiles.applyInArrow(find_tile_links, "node long, neighbour long")


def _shared_prefixes(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each document's prefix shingles that also occur in another group.

    ``left`` counts the shingles from that position onward. Shingles unique to one group sort first,
    so they count toward the prefix length but cannot produce links.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, settings.shingle_words)
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, sets), np.int64))
        return arrays.list_array(np.concatenate(sets).view(np.int64), offsets)

    sets = docs.select(
        "member", "group", map_texts(extract_shingles, "array<long>").alias("shingles")
    )
    entries = materialize(sets, "shingle-sets").select(
        "member",
        "group",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("uses"), _has_several_groups()
    )
    sorted_shingles = (
        skew_join(entries, shingle_stats.filter("has_several_groups"), ["shingle"])
        .groupBy("member", "group", "size")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("shared"))
    )
    min_overlap = F.ceil(
        F.col("size").cast("long") * settings.min_similarity_percent / 100
    )
    prefix_length = F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")
    prefix = F.posexplode(F.slice("shared.shingle", 1, prefix_length)).alias(
        "position", "shingle"
    )
    return (
        sorted_shingles.select(
            "member", "group", "size", F.size("shared").alias("left"), prefix
        )
        .withColumn("left", F.col("left") - F.col("position"))
        .drop("position")
    )


def _apply_positional_filter(
    prefixes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Drop prefix entries with too few remaining shingles to match even the smallest candidate."""
    min_sizes = prefixes.groupBy("shingle").agg(
        F.min("size").cast("long").alias("smallest")
    )
    remaining = F.col("left").cast("long")
    size_sum = F.col("size") + F.col("smallest")
    entries = skew_join(prefixes, min_sizes, ["shingle"]).filter(
        settings.is_similar(remaining, size_sum)
    )
    return entries.select("member", "group", "size", "shingle")


def _assign_cells(prefixes: DataFrame, block_bytes: int) -> DataFrame:
    """Return (member, cell) rows that co-locate cross-group documents with overlapping prefixes.

    A shingle's hub is the smallest member id with that shingle in its prefix. One cell per hub
    keeps cells small but replicates documents across cells. One cell per connected component of
    hubs avoids this but may be very large. Each component uses the strategy that replicates less
    text into tiles.
    """
    hubs = prefixes.groupBy("shingle").agg(
        F.min("member").alias("hub"), _has_several_groups()
    )
    weight = _weight(F.col("size").cast("long") * _BYTES_PER_SHINGLE)
    edges = skew_join(prefixes, hubs.filter("has_several_groups"), ["shingle"])
    edges = materialize(
        edges.select("member", "group", weight, "hub").distinct(), "spokes"
    )
    components = connected_components(
        edges.selectExpr("member AS node", "hub AS neighbour")
    )

    strategies = F.array(
        F.struct(F.lit(False).alias("is_split"), F.col("component").alias("cell")),
        F.struct(F.lit(True).alias("is_split"), F.col("hub").alias("cell")),
    )
    candidates = (
        skew_join(
            edges, components.withColumnRenamed("node", "member"), ["member"], "left"
        )
        .withColumn("component", F.coalesce("component", "member"))
        .select("member", "group", "weight", "component", F.inline(strategies))
    )
    candidates = materialize(candidates.distinct(), "cell-options")
    best_strategies = (
        _plan_cell_layouts(candidates, ["component", "is_split", "cell"], block_bytes)
        .groupBy("component", "is_split")
        .agg(F.sum("copied").alias("copied"))
        .groupBy("component")
        .agg(F.min(F.struct("copied", "is_split"))["is_split"].alias("is_split"))
    )
    assignments = skew_join(
        candidates, best_strategies, ["component", "is_split"], "left_semi"
    )
    return assignments.select("member", "cell")


def _plan_cell_layouts(
    members: DataFrame, keys: list[str], block_bytes: int
) -> DataFrame:
    """Compute each cell's block count and the total weight replicated into its tiles (``copied``).

    Unless the whole cell fits in one block, its ``largest`` group gets dedicated blocks after the
    first ``rest_blocks``. These are never compared with each other, so the cost stays linear for a
    cell with one very large group and a few other documents.
    """
    largest = F.when(F.sum("weight") > block_bytes, F.max(F.struct("weight", "group")))
    largest_weight = F.zeroifnull(largest["weight"]).cast("double")
    rest_weight = F.sum("weight") - largest_weight
    rest_blocks = F.ceil(rest_weight / block_bytes)
    blocks = rest_blocks + F.ceil(largest_weight / block_bytes)
    return (
        members.groupBy(*keys, "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*keys)
        .agg(
            largest["group"].alias("largest"),
            rest_blocks.alias("rest_blocks"),
            blocks.alias("blocks"),
            (rest_weight * blocks + largest_weight * rest_blocks).alias("copied"),
        )
    )


def _tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each member to a block and replicate it to every tile that includes that block."""
    weighted = members.select("cell", "group", _weight(F.octet_length("text")))
    layouts = _plan_cell_layouts(weighted, ["cell"], block_bytes)
    in_largest = F.col("group") == F.col("largest")
    rest_blocks = F.col("rest_blocks")
    blocks = F.col("blocks")
    block = F.when(in_largest, rest_blocks + F.pmod("member", blocks - rest_blocks))
    tile_count = F.when(in_largest, rest_blocks).otherwise(blocks)
    return (
        skew_join(members, layouts, ["cell"])
        .withColumn("block", block.otherwise(F.pmod("member", rest_blocks)))
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("long"), tile_count - 1))
        )
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .select("cell", "low_block", "high_block", "group", "text")
    )


def _spanning_links(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Return at most one edge per document, from its group to the lowest reachable in the tile."""
    sets = build_shingle_sets(tile["text"].combine_chunks(), settings.shingle_words)
    sizes = np.fromiter(map(len, sets), np.int64)
    is_link = settings.is_similar(count_shared_shingles(sets), sizes[:, None] + sizes)
    groups = labels = tile["group"].to_numpy()
    while True:
        new_labels = np.minimum(
            labels, np.where(is_link, labels, labels.max()).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            changed = labels != groups
            return pa.table({"node": groups[changed], "neighbour": labels[changed]})
        labels = new_labels


def _weight(text_bytes: Column) -> Column:
    return F.greatest(text_bytes, F.lit(_LEAST_DOC_BYTES)).alias("weight")


def _has_several_groups() -> Column:
    return (F.min("group") < F.max("group")).alias("has_several_groups")
