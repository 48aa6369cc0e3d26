"""Shared ``foreachBatch`` sinks for the streaming queries.

Spark replays a batch if the query stopped before committing it. Every handler is therefore
idempotent: it only upserts, or inserts rows that are not yet stored. No stream uses a watermark,
so late data is never dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rostersift.sources import filesystem
from rostersift.sources.scratch import temporary_copy
from rostersift.sources.stored_table import StoredTable


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame], object],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each batch's new or updated rows to ``handler``.

    The query resumes from ``checkpoint``. ``every`` is the trigger interval, such as
    ``"1 minute"``. Without it, the query processes all available data and stops.
    """
    return _start_query(df, lambda batch_df, _: handler(batch_df), checkpoint, every)


def append_deduplicated(
    df: DataFrame,
    table: StoredTable,
    order_cols: Sequence[str],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start an insert-only query that appends the first row to arrive for each table key.

    Within a batch, the row that sorts first by ``order_cols`` is kept.

    Spark's state store tracks the keys, so a batch normally does not read the table. Stored keys
    are looked up only when the state may be incomplete: on a replayed batch, or if the table
    predates the stream. Once started, the stream must be the table's only writer.
    """
    spark = table.spark
    preexisting_marker = f"{checkpoint}/handled/inherited"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        started_marker = f"{checkpoint}/handled/{batch_id}"
        is_replay = filesystem.exists(spark, started_marker)
        is_preexisting = filesystem.exists(spark, preexisting_marker)
        if not is_replay:
            if (
                batch_id == 0
                and not is_preexisting
                and (is_preexisting := table.exists())
            ):
                filesystem.touch(spark, preexisting_marker)
            filesystem.touch(spark, started_marker)
        if is_replay or is_preexisting:
            with temporary_copy(spark, batch_df) as incoming_df:
                table.add(
                    incoming_df.join(table.near(incoming_df), table.key, "left_anti")
                )
        else:
            table.add(batch_df)

    return _start_query(
        _deduplicate_stream(df, table.key, order_cols), append_batch, checkpoint, every
    )


def _deduplicate_stream(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Emit the first row by ``order_cols`` for each key not seen in an earlier batch."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    first_row = F.min(F.struct(*order_cols, *value_cols)).alias("_first")
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(first_row, (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .select(*key_cols, "_first.*")
    )


def _start_query(
    df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(handler).start()
