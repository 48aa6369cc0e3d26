"""Detect benchmark items in documents, even when numbers, names and units have been substituted.

Texts are converted to templates that replace those words with typed placeholders. Document template
windows are hash-joined with item template windows. A match counts if its slot bindings are
consistent: each item value maps to one document value, and distinct names stay distinct. Plain-text
windows go through the same join to catch copies that differ in case.

A template window that is mostly placeholders would match any table or list, so it is not searched
for globally. It is compared only at anchors, where a more distinctive window of its item matched.

Templates do not align when values span several words or names are not capitalised. To handle this,
the join also includes a probe from each span of an item: one short window without names. The few
documents that contain a probe are tested against that item's ``slot_patterns``.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersift.llm.sieve import apply_bloom_filter
from rostersift.llm.slot_patterns import (
    PATTERN_WORDS,
    contains_pattern,
    build_span_patterns,
)
from rostersift.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    placeholder,
    window_hash,
    with_templates,
)
from rostersift.operators.keyed import (
    can_broadcast,
    broadcast_if_small,
    skew_join,
    top_per_key,
)
from rostersift.sources.scratch import materialize, scratch_scope

_ITEM_COLUMNS = ["item_id", "item_key", "item_words"]
_LEAK_KEY = ["doc_id", "text_hash", *_ITEM_COLUMNS]
# Matched words are stored as bitmasks, each covering a span of this many item words.
_STRETCH = 32
# Size of one item window, including its words and slots, measured in narrow rows.
_WINDOW_ROWS = 8
# A text with fewer distinct literal words is just a list of values, with no wording to match.
_MIN_LITERAL_WORDS = 2
# Content shared by this many distinct items is too common to identify any of them.
_COMMON_PATTERN_THRESHOLD = 3
_PROBE_WORDS = 4
_SENTENCE_END = r"(?<=[.!?])\s|[。！？\n]"
_FINDING_COLUMNS = ["item_id", "matched_words", "coverage", "reparameterised"]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 8,
    min_matched_words: int = 13,
    min_item_words: int = 5,
) -> DataFrame:
    """Return one row per document (doc_id, text) and benchmark item (item_id, text) it leaks.

    An item is leaked if matching windows cover ``min_matched_words`` of its words, or all of them.
    An item shorter than a window is one window. Returns doc_id, text_hash, item_id, matched_words,
    coverage (fraction of the item matched) and reparameterised (whether any slot value differs).

    In scripts without spaces, such as Chinese, Japanese and Thai, each letter counts as a word.

    Windows that are mostly slots count if they match verbatim, if they align with a distinctive
    window, or if the item's whole template matches. An item made up almost entirely of capitalised
    words is identified by those words, and a plain list of numbers and units by its values.

    Boilerplate shared verbatim by three or more items, such as an instruction, is excluded unless
    the item has no other content. If three or more items share a template, matches with substituted
    values are attributed to the first. Items under ``min_item_words`` occur in clean text by
    chance, so they count only as a verbatim match of a whole sentence, line or text.

    Null and empty texts match nothing. Texts of any length are searched in full. Duplicate rows
    count once, and rows with equal or null ids are distinguished by text. Other columns are
    ignored. If either input is empty, no rows are returned.
    """
    if not 0 < window_words <= _STRETCH:
        raise ValueError(f"window_words must be from 1 to {_STRETCH}.")
    with scratch_scope(docs.sparkSession) as materialize_result:
        all_items = materialize(_prepare_items(benchmark), "items")
        is_short = F.col("item_words") < min_item_words
        items = all_items.filter(~is_short)
        short_items = all_items.filter(is_short)
        positions = materialize(
            _item_window_positions(items, window_words), "item-places"
        )
        item_windows = materialize(
            _item_windows(positions, window_words, min_item_words), "item-windows"
        )
        patterns = materialize(_distinctive_patterns(items), "patterns")

        widths = item_windows.agg(F.sort_array(F.collect_set("width"))).first()[0] or [
            window_words
        ]
        lookup = item_windows.filter(F.col("stands_alone") | F.col("is_anchor"))
        lookup = lookup.unionByName(
            _select_probes(positions, patterns), allowMissingColumns=True
        )
        doc_windows = _document_windows(docs, widths, with_probes=True)
        matches = materialize(
            _aggregate_bindings(
                _match_windows(doc_windows, materialize(lookup, "searched"))
            ),
            "found",
        )
        bindings, anchors = matches.filter("stands_alone"), matches.filter("is_anchor")
        if not anchors.isEmpty():
            anchored_matches = _match_anchored_windows(
                docs, widths, anchors, item_windows.filter(~F.col("stands_alone"))
            )
            bindings = bindings.union(_aggregate_bindings(anchored_matches))
        leaks = _compute_coverage(_build_alignments(bindings)).filter(
            F.col("matched_words") >= F.least("item_words", F.lit(min_matched_words))
        )
        leaks = materialize(leaks, "window-leaks")

        full_matches = leaks.filter(F.col("matched_words") == F.col("item_words"))
        candidates = (
            matches.filter(F.isnull("stands_alone"))
            .select(_LEAK_KEY)
            .subtract(full_matches.select(_LEAK_KEY))
        )
        if not (candidates := materialize(candidates, "probed")).isEmpty():
            leaks = leaks.union(_find_pattern_leaks(docs, candidates, patterns))
            order = [F.desc("matched_words"), "reparameterised"]
            leaks = top_per_key(leaks, _LEAK_KEY, order, 1).drop("ordinal")
        if not short_items.isEmpty():
            leaks = leaks.union(_find_short_item_leaks(docs, short_items))
        leaks = leaks.withColumn(
            "coverage", F.col("matched_words") / F.col("item_words")
        )
        return materialize_result(
            leaks.select("doc_id", "text_hash", *_FINDING_COLUMNS), "leaks"
        )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return doc_id, contaminated, n_items and the top leak's findings for each row of ``docs``.

    Leaks are ranked by most matched words, then smallest item_id. Clean rows have null findings.
    """
    top_leak = F.min(
        F.struct((-F.col("matched_words")).alias("rank"), *_FINDING_COLUMNS)
    )
    by_document = leaks.groupBy(
        _document_key(F.col("text_hash")).alias("document")
    ).agg(F.count("*").alias("n_items"), top_leak.alias("worst"))
    keyed_docs = docs.select(
        "doc_id", _document_key(F.xxhash64("text")).alias("document")
    )
    return skew_join(keyed_docs, by_document, ["document"], "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        *(F.col("worst")[name].alias(name) for name in _FINDING_COLUMNS),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no leak, preserving all columns."""
    contaminated = broadcast_if_small(leaks.select("doc_id", "text_hash"))
    same_id = docs["doc_id"].eqNullSafe(contaminated["doc_id"])
    same_text = F.xxhash64(docs["text"]) == contaminated["text_hash"]
    return docs.join(contaminated, same_id & same_text, "left_anti")


def _document_key(text_hash: Column) -> Column:
    return F.struct("doc_id", text_hash.alias("text_hash"))


def _document_windows(
    docs: DataFrame, widths: list[int], with_probes: bool = False
) -> DataFrame:
    last_start = F.size("plain") - min(widths)
    window_hashes = [
        window_hash(view, width) for view in ("plain", "template") for width in widths
    ]
    if with_probes:
        window_hashes.append(_probe_hash())
    return (
        with_templates(
            docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        )
        .withColumn(
            "at", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
        )
        .withColumn("window", F.explode(F.array(*window_hashes)))
        .withColumn("found", F.slice("words", F.col("at") + 1, max(widths)))
        .select("doc_id", "text_hash", "at", "window", "found")
    )


def _prepare_items(benchmark: DataFrame) -> DataFrame:
    """Template non-empty items, setting ``has_variants`` unless another represents the template."""
    items = (
        with_templates(benchmark.select("item_id", "text").distinct())
        .withColumns({"item_key": F.xxhash64("text"), "item_words": F.size("words")})
        .filter(F.col("item_words") > 0)
        .withColumn("types", F.zip_with("written", "words", placeholder))
        .withColumn("template_key", F.xxhash64("template"))
    )
    templates = items.groupBy("template_key").agg(
        F.count_distinct(F.xxhash64("plain")).alias("fillings"),
        F.min(F.struct("item_id", "item_key"))["item_key"].alias("first_key"),
    )
    has_variants = (F.col("fillings") < _COMMON_PATTERN_THRESHOLD) | (
        F.col("item_key") == F.col("first_key")
    )
    return skew_join(items, templates, ["template_key"]).select(
        *(*_ITEM_COLUMNS, "words", "types", "plain", "template", "template_key"),
        has_variants.alias("has_variants"),
    )


def _item_window_positions(items: DataFrame, window_words: int) -> DataFrame:
    """Extract non-boilerplate windows at ``item_at``; set ``item_words`` to the words covered."""

    def slice_window(view: str) -> Column:
        return F.slice(view, F.col("at") + 1, "width")

    positions = (
        items.withColumn("width", F.least("item_words", F.lit(window_words)))
        .withColumn(
            "has_wording",
            _count_literal_words("words", "types", with_names=True)
            >= _MIN_LITERAL_WORDS,
        )
        .withColumn(
            "names_are_fixed",
            _count_literal_words("words", "types") < _MIN_LITERAL_WORDS,
        )
        .withColumn("words_key", F.xxhash64("plain"))
        .withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.col("item_words") - F.col("width")))
        )
        .withColumns(
            {"expected": slice_window("words"), "slots": slice_window("types")}
        )
        .withColumns({view: slice_window(view) for view in ("plain", "template")})
        .withColumn("wording_key", F.xxhash64("plain"))
        .drop("words", "types")
    )
    frequency_flags = positions.groupBy("wording_key").agg(
        (F.count_distinct("words_key") < _COMMON_PATTERN_THRESHOLD).alias(
            "in_few_items"
        ),
        (F.count_distinct("template_key") < _COMMON_PATTERN_THRESHOLD).alias(
            "in_few_templates"
        ),
    )
    is_item_specific = F.col("in_few_items") | (
        F.col("in_few_templates") & F.col("has_variants")
    )
    by_item = Window.partitionBy(*_ITEM_COLUMNS)
    new_words = F.least("width", F.col("at") - F.lag("at").over(by_item.orderBy("at")))
    return (
        skew_join(positions, frequency_flags, ["wording_key"])
        .withColumn(
            "counts", is_item_specific | ~F.bool_or(is_item_specific).over(by_item)
        )
        .filter("counts")
        .withColumn("new_words", new_words)
        .withColumn("item_words", F.sum("new_words").over(by_item).cast("int"))
        .withColumns({"item_at": F.col("at"), "at": F.lit(0)})
    )


def _count_literal_words(
    words_col: str, slots_col: str, with_names: bool = False
) -> Column:
    """Count distinct words that are not slot values, including names if ``with_names`` is set."""

    def is_literal(_: Column, step: Column) -> Column:
        slot = F.get(slots_col, step)
        return F.isnull(slot) | (F.lit(with_names) & (slot == NAME))

    return F.size(F.array_distinct(F.filter(words_col, is_literal)))


def _item_windows(
    positions: DataFrame, window_words: int, min_item_words: int
) -> DataFrame:
    """Build the plain-text and template windows of all items.

    A window with ``stands_alone`` counts wherever it matches. The others are compared only where an
    ``is_anchor`` window matched: any distinctive window of the item, or its best if it has none.
    """
    by_item = Window.partitionBy(*_ITEM_COLUMNS)
    is_distinctive = 2 * F.col("wording") >= F.col("width")
    best_position = F.min(F.struct((-F.col("wording")).alias("rank"), "item_at")).over(
        by_item
    )["item_at"]
    needs_anchor = (
        F.col("has_variants")
        & F.col("has_wording")
        & ~F.bool_and(is_distinctive).over(by_item)
    )
    items = positions.withColumn(
        "checked_steps", F.array_compact(F.transform("slots", _step_if_checked))
    )

    def hash_view(view: str) -> Column:
        widths = range(min(min_item_words, window_words), window_words + 1)
        by_width = (
            F.when(F.col("width") == width, window_hash(view, width))
            for width in widths
        )
        return F.coalesce(*by_width).alias(view)

    shared_columns = [
        *_ITEM_COLUMNS,
        "width",
        "expected",
        "slots",
        "checked_steps",
        "names_are_fixed",
    ]
    windows = items.select(
        *(*shared_columns, "item_at", "has_wording", "has_variants"),
        *map(hash_view, ("plain", "template")),
        _count_literal_words("expected", "slots").alias("wording"),
    ).withColumns(
        {
            "is_anchor": needs_anchor
            & (is_distinctive | (F.col("item_at") == best_position)),
            "must_be_whole": ~F.bool_or(is_distinctive).over(by_item),
        }
    )
    shared_columns += ["item_at", "is_anchor", "must_be_whole"]

    def select_windows(view: str, is_standalone: Column, df: DataFrame) -> DataFrame:
        return df.select(
            F.col(view).alias("window"),
            is_standalone.alias("stands_alone"),
            *shared_columns,
        )

    is_searchable = F.col("has_variants") & (is_distinctive | F.col("has_wording"))
    template_windows = select_windows(
        "template", is_distinctive, windows.filter(is_searchable)
    )
    return select_windows("plain", F.lit(True), windows).union(template_windows)


def _step_if_checked(slot: Column, step: Column) -> Column:
    return F.when(slot.isin(NUMBER, UNIT, NAME), step)


def _distinctive_patterns(items: DataFrame) -> DataFrame:
    patterns = build_span_patterns(items.filter("has_variants"))
    common_patterns = (
        patterns.groupBy("pattern")
        .count()
        .filter(F.col("count") >= _COMMON_PATTERN_THRESHOLD)
    )
    return skew_join(patterns, common_patterns, ["pattern"], "left_anti")


def _select_probes(positions: DataFrame, patterns: DataFrame) -> DataFrame:
    """Select one short window without names per pattern, preferring the rarest, then the longest."""
    words, slots = (F.slice(name, 1, _PROBE_WORDS) for name in ("expected", "slots"))
    literal_length = F.length(
        F.array_join(F.filter(words, lambda _, i: F.isnull(F.get(slots, i))), "")
    )
    probes = positions.filter(
        ~F.array_contains(slots, NAME).eqNullSafe(True) & (literal_length > 0)
    ).select(
        *(
            *_ITEM_COLUMNS,
            "item_at",
            literal_length.alias("letters"),
            _probe_hash().alias("window"),
        ),
        F.floor(F.col("item_at") / PATTERN_WORDS).alias("stretch"),
    )
    probes = probes.join(patterns, ["item_key", "stretch"], "left_semi")
    with_counts = skew_join(probes, probes.groupBy("window").count(), ["window"])
    best_probes = top_per_key(
        with_counts,
        [*_ITEM_COLUMNS, "stretch"],
        ["count", F.desc("letters"), "item_at"],
        1,
    )
    return best_probes.select("window", *_ITEM_COLUMNS)


def _probe_hash() -> Column:
    return F.bitwise_not(window_hash("template", _PROBE_WORDS))


def _find_pattern_leaks(
    docs: DataFrame, candidates: DataFrame, patterns: DataFrame
) -> DataFrame:
    """Count the words in spans whose patterns match, for documents that contain a probe."""
    texts = docs.select("text", F.xxhash64("text").alias("text_hash"))
    texts = texts.join(
        broadcast_if_small(candidates.select("text_hash")), "text_hash", "left_semi"
    )
    words = with_templates(texts.dropDuplicates(["text_hash"])).select(
        "text_hash", "words"
    )
    pairs = skew_join(
        skew_join(candidates, patterns, ["item_key"]), words, ["text_hash"]
    )
    matches = pairs.filter(contains_pattern(F.col("words"), F.col("pattern")))
    return matches.groupBy(_LEAK_KEY).agg(
        F.least(F.sum("pattern_words"), "item_words"), F.lit(True)
    )


def _find_short_item_leaks(docs: DataFrame, short_items: DataFrame) -> DataFrame:
    """Find the ``short_items`` that match an entire sentence, line or text verbatim."""
    segments = F.concat(
        F.array("text"), F.split("text", "\n"), F.split("text", _SENTENCE_END)
    )
    df = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    join_key = F.xxhash64("plain").alias("window")
    df = with_templates(df.withColumn("text", F.explode(F.array_distinct(segments))))
    matches = _match_windows(
        df.select("doc_id", "text_hash", join_key),
        short_items.select(join_key, *_ITEM_COLUMNS),
    )
    return (
        matches.select(_LEAK_KEY)
        .distinct()
        .select(*_LEAK_KEY, "item_words", F.lit(False))
    )


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document windows, which are many times the size of the corpus, with item windows.

    If the benchmark is too large to broadcast, a Bloom filter limits the shuffle to likely matches.
    """
    if can_broadcast(item_windows.sparkSession, _WINDOW_ROWS * item_windows.count()):
        return doc_windows.join(F.broadcast(item_windows), "window")
    return skew_join(
        apply_bloom_filter(doc_windows, item_windows, "window"),
        item_windows,
        ["window"],
    )


def _match_anchored_windows(
    docs: DataFrame, widths: list[int], anchors: DataFrame, dependent_windows: DataFrame
) -> DataFrame:
    """Match each item's ``dependent_windows`` at the exact positions implied by ``anchors``.

    Only documents with an anchor are tokenized again. The text hash and position are added to the
    join key so that a window cannot match an unrelated table or list elsewhere.
    """

    def build_join_key(position: Column) -> Column:
        return F.xxhash64("window", "text_hash", position)

    def is_name_unchanged(step: Column) -> Column:
        return (F.get("slots", step) != NAME) | (
            F.get("found", step) == F.get("expected", step)
        )

    anchors = materialize(
        anchors.select("text_hash", "item_key", "shift").distinct(), "anchors"
    )
    item_windows = skew_join(anchors, dependent_windows, ["item_key"])
    item_windows = item_windows.withColumn(
        "window", build_join_key(F.col("shift") + F.col("item_at"))
    )
    item_windows = materialize(
        item_windows.drop("text_hash", "shift"), "anchored-windows"
    )
    text_hashes = broadcast_if_small(anchors.select("text_hash"))
    has_anchor = F.xxhash64("text") == F.col("text_hash")
    anchored_docs = docs.select("doc_id", "text").join(
        text_hashes, has_anchor, "left_semi"
    )
    doc_windows = _document_windows(anchored_docs, widths)

    by_alignment = Window.partitionBy(*_LEAK_KEY, F.col("at") - F.col("item_at"))
    is_full_match = (
        F.count("*").over(by_alignment) == F.col("item_words") - F.col("width") + 1
    )
    names_unchanged = F.bool_and(F.forall("checked_steps", is_name_unchanged)).over(
        by_alignment
    )
    return (
        _match_windows(
            doc_windows.withColumn("window", build_join_key(F.col("at"))), item_windows
        )
        .distinct()
        .withColumns({"is_whole": is_full_match, "keeps_names": names_unchanged})
        .filter(F.col("is_whole") | ~F.col("must_be_whole"))
        .filter(F.col("keeps_names") | ~F.col("names_are_fixed"))
    )


def _aggregate_bindings(matches: DataFrame) -> DataFrame:
    """Aggregate slot bindings (``value`` to ``filled``) and matched words for each ``shift``.

    A leak produces many overlapping windows. All columns here are fixed-width so that a hash
    aggregate can merge them incrementally, even if most documents are contaminated.
    """
    word_mask = F.expr(f"shiftleft(shiftleft(1L, width) - 1, item_at % {_STRETCH})")
    return (
        matches.withColumn(
            "is_verbatim", F.slice("found", 1, "width") == F.col("expected")
        )
        .withColumn("step", F.explode_outer("checked_steps"))
        .groupBy(
            *(*_LEAK_KEY, "stands_alone", "is_anchor"),
            (F.col("at") - F.col("item_at")).alias("shift"),
            F.expr(f"item_at div {_STRETCH}").alias("stretch"),
            (F.get("slots", "step") == NAME).alias("is_name"),
            F.xxhash64(F.get("expected", "step")).alias("value"),
            F.xxhash64(F.get("found", "step")).alias("filled"),
        )
        .agg(
            F.bit_or(word_mask).alias("matched"),
            F.bit_or(F.when(F.col("is_verbatim"), word_mask)).alias("verbatim"),
            F.bool_and("is_verbatim").alias("is_verbatim"),
        )
    )


def _build_alignments(bindings: DataFrame) -> DataFrame:
    """Collect the ``masks`` of matched words for each alignment of a document with an item.

    Inserting or deleting a word shifts the words after it, so shifts less than one item length
    apart are grouped into one alignment. If an alignment's slot bindings are inconsistent, only
    its verbatim windows count.
    """

    def count_distinct_if(condition: Column, *columns: str) -> Column:
        return F.size(F.collect_set(F.when(condition, F.xxhash64(*columns))))

    def collect_masks(column: str) -> Column:
        return F.collect_set(F.struct("stretch", F.col(column).alias("mask")))

    all_slots, is_name = F.lit(True), F.col("is_name")
    values_consistent = count_distinct_if(
        all_slots, "value", "filled"
    ) == count_distinct_if(all_slots, "value")
    names_distinct = count_distinct_if(is_name, "value", "filled") == count_distinct_if(
        is_name, "filled"
    )
    is_consistent = values_consistent & names_distinct
    by_shift = Window.partitionBy(*_LEAK_KEY).orderBy("shift")
    is_new_alignment = F.col("shift") - F.lag("shift").over(by_shift) >= F.col(
        "item_words"
    )
    aligned = bindings.withColumn("is_apart", is_new_alignment)
    aligned = aligned.withColumn("place", F.count_if("is_apart").over(by_shift))
    return aligned.groupBy(*_LEAK_KEY, "place").agg(
        F.when(is_consistent, collect_masks("matched"))
        .otherwise(collect_masks("verbatim"))
        .alias("masks"),
        (is_consistent & ~F.bool_and("is_verbatim")).alias("reparameterised"),
    )


def _compute_coverage(alignments: DataFrame) -> DataFrame:
    """Count matched words per document and item across alignments, counting each word once."""
    # A window may extend into the next span, whose words occupy the upper half of the mask.
    span_mask = F.expr(f"shiftright(mask, {_STRETCH} * beyond) & {2**_STRETCH - 1}")
    reparameterised = F.bool_or("reparameterised").alias("reparameterised")
    return (
        alignments.select(*_LEAK_KEY, "reparameterised", F.inline("masks"))
        .withColumn("beyond", F.explode(F.lit([0, 1])))
        .groupBy(*_LEAK_KEY, F.col("stretch") + F.col("beyond"))
        .agg(F.bit_count(F.bit_or(span_mask)).alias("words"), reparameterised)
        .groupBy(_LEAK_KEY)
        .agg(F.sum("words").alias("matched_words"), reparameterised)
    )
