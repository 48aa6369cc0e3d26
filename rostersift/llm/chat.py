"""Format conversations as training examples with a loss mask, using any chat template."""

import hashlib
import itertools
from collections.abc import Collection, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.llm.chat_templates import (
    CHATML,
    ChatTemplate,
    Span,
    Turn,
    check_segment_boundary,
    locate_turns,
    parse_chatml,
    unescape_chatml,
)
from rostersift.llm.tasks import (
    Batches,
    make_batch_builder,
    map_batches,
    iter_rows,
    sanitize_text,
)
from rostersift.operators.keyed import broadcast_if_small
from rostersift.operators.ordered import with_window_columns, hot_key_blocks

EXAMPLE_SCHEMA = """conv_id long, segment long, formatted string,
    turns array<struct<start: int, text_start: int, text_end: int, end: int>>,
    loss_mask array<struct<start: int, end: int>>, rewrites_history boolean"""
DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean"""

# Number of preceding turns rendered with a segment. Odd, to detect parity-dependent templates.
OVERLAP_TURNS = 3


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int | None = 256,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows into examples matching ``EXAMPLE_SCHEMA``.

    The ``turns`` and ``rewrites_history`` columns come from ``locate_turns``. ``loss_mask`` holds
    the text ranges for ``loss_roles``, excluding template markers. Conversations longer than
    ``segment_turns`` are split into examples numbered by ``segment`` from 0, which concatenate to
    the full rendering. A conversation stays a single example if ``segment_turns`` is None or if the
    template rewrites history, which leaves no turn boundaries to split on.

    Additive templates such as ChatML render segments independently, so no task holds a huge
    conversation. Each segment after the first is also rendered with the preceding ``OVERLAP_TURNS``
    turns, and the job fails if its output differs. For non-additive templates and unsplit
    conversations, every prefix of the conversation is rendered in a single task, in time quadratic
    in the number of turns.

    A null role or text is treated as empty, and texts are never split or truncated. Rows are sorted
    by turn (nulls last), then by role and text. Duplicate rows are all rendered. Rows with a null
    conv_id form one conversation. Other columns are ignored. Empty input produces no rows.
    """
    to_batches = make_batch_builder(EXAMPLE_SCHEMA)

    def render_partition(batches: Batches) -> Iterator[tuple]:
        for (conv_id, first_segment), rows in itertools.groupby(
            iter_rows(batches), key=lambda row: row[:2]
        ):
            overlap, messages = [], []
            for *_, is_overlap, role, text in rows:
                (overlap if is_overlap else messages).append(Turn(role, text))
            if not messages:
                continue
            if overlap:
                check_segment_boundary(template, overlap, messages)
            formatted, spans, rewrites_history = locate_turns(template, messages)
            skip_split = rewrites_history or segment_turns is None
            parts = _split_rendering(
                formatted, spans, len(spans) if skip_split else segment_turns
            )
            roles = (message.role for message in messages)
            for segment, (text, segment_spans) in enumerate(parts, first_segment):
                loss_mask = [
                    (span.text_start, span.text_end)
                    for span, role in zip(segment_spans, roles)
                    if role in loss_roles
                ]
                yield conv_id, segment, text, segment_spans, loss_mask, rewrites_history

    rows = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    sorted_df = _partition_into_segments(
        rows, segment_turns if template.is_additive else None
    )
    segments = sorted_df.select("conv_id", "segment", "is_lead_in", "role", "text")
    return map_batches(
        segments, lambda batches: to_batches(render_partition(batches)), EXAMPLE_SCHEMA
    )


def digest_conversations(examples: DataFrame) -> DataFrame:
    """Parse stored ChatML examples into one ``DIGEST_SCHEMA`` row per conversation for auditing.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss mask. SHA-256 must be computed
    sequentially, so a conversation's segments are streamed through a single task in small batches.
    """
    to_batches = make_batch_builder(DIGEST_SCHEMA)

    def digest(batches: Batches) -> Batches:
        conversations = itertools.groupby(iter_rows(batches), key=lambda row: row[0])
        return to_batches(
            (conv_id, *_digest_segments(segments))
            for conv_id, segments in conversations
        )

    # Most conversations have a single segment and can be hashed without repartitioning.
    multi_segment_ids = broadcast_if_small(
        examples.filter("segment = 1").selectExpr("conv_id AS long_id")
    )
    join_cond = F.col("conv_id").eqNullSafe(F.col("long_id"))
    single_df, multi_df = (
        examples.join(multi_segment_ids, join_cond, how)
        for how in ("left_anti", "left_semi")
    )
    sorted_df = multi_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    columns = ["conv_id", "formatted", "loss_mask", "rewrites_history"]
    single_digests, multi_digests = (
        map_batches(df.select(columns), digest, DIGEST_SCHEMA)
        for df in (single_df, sorted_df)
    )
    return single_digests.union(multi_digests)


def _partition_into_segments(df: DataFrame, segment_turns: int | None) -> DataFrame:
    """Co-locate and sort each segment's turns, preceded by copies of its overlap turns.

    If ``segment_turns`` is None, the entire conversation is segment 0.
    """
    turn_order = [F.isnull("turn"), F.col("turn")]
    sort_cols = [*turn_order, F.col("role"), F.col("text")]
    if segment_turns is None:
        sorted_df = df.repartition("conv_id").sortWithinPartitions(
            "conv_id", *sort_cols
        )
        return sorted_df.withColumns({"segment": F.lit(0), "is_lead_in": F.lit(False)})

    # Split blocks by turn only, to keep texts out of the sample used to pick block boundaries.
    block = hot_key_blocks(df, ["conv_id"], turn_order)
    numbered = with_window_columns(
        df, ["conv_id"], sort_cols, block, totals={"ordinal": F.lit(1)}
    )
    base_segment = F.floor((F.col("ordinal") - 1) / segment_turns)
    overlaps_next = F.pmod(-F.col("ordinal"), segment_turns) < OVERLAP_TURNS
    segments = F.sequence(base_segment, base_segment + overlaps_next.cast("int"))
    numbered = numbered.withColumn("segment", F.explode(segments))
    numbered = numbered.withColumn("is_lead_in", F.col("segment") > base_segment)
    # Numbering already partitioned the rows by conversation, unless hot keys were split in blocks.
    if block is not None:
        numbered = numbered.repartition("conv_id", "segment")
    return numbered.sortWithinPartitions("conv_id", "segment", "ordinal")


def _split_rendering(
    formatted: str, spans: list[Span], size: int
) -> Iterator[tuple[str, list[Span]]]:
    """Split rendered text into segments of ``size`` turns, with spans relative to each segment."""
    offsets = [0, *(span.start for span in spans[size::size]), len(formatted)]
    for (start, end), segment_spans in zip(
        itertools.pairwise(offsets), itertools.batched(spans, size)
    ):
        yield formatted[start:end], [
            Span(*(pos - start for pos in span)) for span in segment_spans
        ]


def _digest_segments(segments: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = 0
    loss_chars = 0
    formatted_chars = 0
    any_rewritten = False
    for _, formatted, loss_mask, rewrites_history in segments:
        for role, text in parse_chatml(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            turn_count += 1
        for span in loss_mask:
            text = unescape_chatml(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(formatted)
        any_rewritten |= rewrites_history
    return (
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        any_rewritten,
    )
