"""Scan the records of split CSV files in parallel, one task per piece.

A piece is a chunk of complete lines. Quoted fields may contain line breaks, so a piece's starting
quote state cannot be determined in isolation. Its ending state is first computed for both possible
starting states. These flags are then propagated in file order to resolve the actual starting
states. Records that span piece boundaries are reassembled separately, and the header is joined to
every piece of the file.

Only flags, headers and boundary-spanning records are shuffled. No task or value ever holds an
entire file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rostersift.functions import csv_text
from rostersift.operators.keyed import broadcast_if_small, skew_join
from rostersift.sources.scratch import materialize, scratch_scope

PIECE_BYTES_SETTING = "spark.rostersift.pieceBytes"
DEFAULT_PIECE_BYTES = 4 * 2**20

_PIECE_KEY = ["file", "piece"]


class ScannedPieces(NamedTuple):
    """Result of ``scan_pieces``.

    ``files`` has one row per ``file`` with its ``header`` (null for an empty file), ``records``
    count and ``is_malformed`` flag. ``parts`` has the CSV ``lines`` after the header in batches,
    each with its ``file``, ``header`` and record offset (``records_before``).
    """

    files: DataFrame
    parts: DataFrame


def piece_bytes(spark: SparkSession) -> int:
    """Return the file split threshold in bytes, which is also the approximate piece size."""
    return int(spark.conf.get(PIECE_BYTES_SETTING, str(DEFAULT_PIECE_BYTES)))


def scan_pieces(pieces: DataFrame) -> ScannedPieces:
    """Scan materialized pieces with columns ``file``, ``preamble_lines``, ``piece``, ``content``.

    ``file`` is any unique file identifier, and ``piece`` increases with position in the file.
    """
    with scratch_scope(pieces.sparkSession) as materialize_output:
        pieces = _strip_preamble(pieces)
        quote_states = materialize(_compute_quote_states(pieces), "quote-states")
        parts = materialize_output(
            _split_into_lines(_align_to_record_boundaries(pieces, quote_states)),
            "piece-lines",
        )
        file_stats = parts.groupBy("file").agg(
            F.first("header").alias("header"),
            F.sum("records").alias("records"),
            F.bool_or("is_too_wide").alias("is_too_wide"),
        )
        is_malformed = F.col("is_unclosed") | F.col("is_too_wide").eqNullSafe(True)
        files = (
            quote_states.select("file", "is_unclosed")
            .distinct()
            .join(file_stats, "file", "left")
        )
        files = files.select(
            "file", "header", "records", is_malformed.alias("is_malformed")
        )
        records_before = _sum_preceding(F.col("records")).alias("records_before")
        offsets = materialize_output(
            parts.select(*_PIECE_KEY, records_before), "piece-numbers"
        )
        parts_with_offsets = parts.join(broadcast_if_small(offsets), _PIECE_KEY)
        return ScannedPieces(
            materialize_output(files, "split-files"),
            parts_with_offsets.select("file", "header", "records_before", "lines"),
        )


def _strip_preamble(pieces: DataFrame) -> DataFrame:
    """Strip the byte order mark and the preamble, which may span multiple pieces."""
    with_line_counts = pieces.withColumn(
        "line_count", csv_text.count_line_feeds(F.col("content"))
    )
    leading_pieces = with_line_counts.select(
        *_PIECE_KEY,
        (F.row_number().over(_file_window()) == 1).alias("is_first"),
        (F.col("preamble_lines") - _sum_preceding(F.col("line_count"))).alias(
            "to_skip"
        ),
    )
    leading_pieces = materialize(
        leading_pieces.filter("is_first OR to_skip > 0"), "openings"
    )
    content = F.col("content")
    to_skip = F.col("to_skip")
    text = F.when(F.col("is_first"), csv_text.strip_bom(content)).otherwise(content)
    stripped = F.when(to_skip.isNull(), content).otherwise(
        csv_text.skip_lines(text, to_skip)
    )
    joined = pieces.join(broadcast_if_small(leading_pieces), _PIECE_KEY, "left")
    return joined.select(*_PIECE_KEY, stripped.alias("content"))


def _compute_quote_states(pieces: DataFrame) -> DataFrame:
    """Compute each piece's start and end quote states and the piece its first record began in."""
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    transitions = pieces.select(
        *_PIECE_KEY,
        csv_text.ends_inside_quotes(F.col("content")).alias("opens"),
        csv_text.ends_inside_quotes(_prepend_quote()).alias("stays_open"),
        (F.length(csv_text.take_complete_records(_prepend_quote(), limit=1)) - 1).alias(
            "record_end"
        ),
    )
    # A piece preserves the quote state, flips it, or resets it to a fixed value. The state after a
    # piece is therefore the value at the last reset, toggled once for each flip since then.
    running_window = _file_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reset_state = F.when(opens == stays_open, opens.cast("int") + F.col("flips"))
    ends_open = (
        F.zeroifnull(F.last(reset_state, True).over(running_window)) + F.col("flips")
    ) % 2 == 1
    record_start_piece = F.when(
        ~F.col("starts_open") | (F.col("record_end") >= 0), F.col("piece")
    )
    full_window = _file_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        transitions.withColumn(
            "flips", F.count_if(opens & ~stays_open).over(running_window)
        )
        .withColumn("ends_open", ends_open)
        .withColumn("starts_open", F.lag("ends_open", 1, False).over(_file_window()))
        .withColumn(
            "began_in", F.max(record_start_piece).over(_preceding_pieces_window())
        )
        .withColumn("is_unclosed", F.last("ends_open").over(full_window))
        .select(
            *_PIECE_KEY,
            "starts_open",
            "ends_open",
            "record_end",
            "began_in",
            "is_unclosed",
        )
    )


def _align_to_record_boundaries(
    pieces: DataFrame, quote_states: DataFrame
) -> DataFrame:
    """Move each boundary-spanning record into its own piece, after the piece it starts in."""
    content, rest = F.col("content"), F.col("rest")
    head = (
        F.when(~F.col("starts_open"), "")
        .when(F.col("record_end") >= 0, F.left(content, "record_end"))
        .otherwise(content)
    )
    body = F.when(F.col("ends_open"), csv_text.take_complete_records(rest)).otherwise(
        rest
    )
    segments = (
        pieces.join(
            broadcast_if_small(quote_states.filter(~F.col("is_unclosed"))), _PIECE_KEY
        )
        .withColumn("head", head)
        .withColumn("rest", F.substr(content, F.length("head") + 1))
        .withColumn("body", body)
        .withColumn("tail", F.substr(rest, F.length("body") + 1))
    )
    segments = materialize(
        segments.select(*_PIECE_KEY, "began_in", "head", "body", "tail"), "cut-pieces"
    )
    fragments = segments.select(*_PIECE_KEY, "began_in", F.col("head").alias("text"))
    fragments = fragments.union(segments.select(*_PIECE_KEY, "piece", "tail")).filter(
        F.col("text") != ""
    )
    record = F.array_join(
        F.sort_array(F.collect_list(F.struct("piece", "text")))["text"], ""
    )
    reassembled = fragments.groupBy("file", 2 * F.col("began_in") + 1).agg(record)
    return (
        segments.select("file", 2 * F.col("piece"), "body")
        .union(reassembled)
        .toDF(*_PIECE_KEY, "content")
    )


def _split_into_lines(pieces: DataFrame) -> DataFrame:
    # Prepend a newline so that the first character is never treated as a byte order mark.
    text = F.concat(F.lit("\n"), "content")
    first_record = F.struct("piece", csv_text.first_record(text, 0).alias("record"))
    headers = (
        pieces.select("file", first_record.alias("first"))
        .groupBy("file")
        .agg(F.min(F.when(F.col("first.record") != "", F.col("first"))).alias("first"))
        .dropna(subset="first")
        .select(
            "file", "first.piece", csv_text.parse_record_fields(F.col("first.record"))
        )
    )
    headers = materialize(headers.toDF("file", "header_piece", "header"), "headers")
    header_offset = (F.col("piece") == F.col("header_piece")).cast("int")
    return (
        skew_join(pieces, headers, ["file"])
        .withColumn("scan", csv_text.scan_records(text, F.lit(0), F.size("header")))
        .withColumn("is_too_wide", ~csv_text.is_scan_complete(F.col("scan")))
        .withColumn(
            "lines",
            F.slice(F.array_remove("scan", ""), header_offset + 1, F.size("scan")),
        )
        .select(
            *_PIECE_KEY,
            "header",
            "is_too_wide",
            "lines",
            F.size("lines").alias("records"),
        )
    )


def _prepend_quote() -> Column:
    return F.concat(F.lit('"'), "content")


def _file_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("piece")


def _preceding_pieces_window() -> WindowSpec:
    return _file_window().rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(value: Column) -> Column:
    return F.zeroifnull(F.sum(value).over(_preceding_pieces_window()))
