"""Streaming updates to per-run counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rostersift.operators.attempts import update_run_counters, get_run_steps
from rostersift.sources.scratch import materialize, temporary_copy
from rostersift.sources.stored_table import StoredTable
from rostersift.streaming.sink import for_each_batch

_RUN, _STEP = ["run_id"], ["run_id", "seq"]
_STEP_SCHEMA = "run_id bigint, seq bigint, outcome string"
# ``based_on`` is the steps table version at the start of the last batch that updated the row.
_COUNTER_SCHEMA = """
    run_id bigint, success bigint, failed bigint, skipped bigint, dropped bigint, ended string,
    stop_seq bigint, last_seq bigint, based_on bigint"""


class RunProgress:
    """Persistent per-run counters, updated from a stream of attempts.

    Updates are incremental, so the cost of a batch does not grow with the length of a run. An
    attempt that stops its run may arrive out of order, invalidating later attempts that were
    already counted. To handle this and to detect duplicates, every attempt's outcome is stored. A
    table is used because per-run streaming state could grow too large for a single task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._steps = StoredTable(spark, f"{folder}/steps", _STEP_SCHEMA, _STEP)
        self._counters = StoredTable(spark, f"{folder}/counters", _COUNTER_SCHEMA, _RUN)

    def follow(
        self, attempts: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the counters for each batch of attempts."""
        return for_each_batch(attempts, self.update, checkpoint, every)

    def update(self, attempts: DataFrame) -> None:
        """Apply one batch. As in a stream, a failed batch must be retried before any other."""
        unseen_steps = get_run_steps(attempts).join(
            self._steps.near(attempts), _STEP, "left_anti"
        )
        with temporary_copy(self._steps.spark, unseen_steps) as new_steps:
            # Write the counters first: once the steps are stored, a replay detects no new steps.
            self._counters.add(self._advanced(new_steps))
            self._steps.add(new_steps)

    def read(self) -> DataFrame:
        """Return the counters as of the last completed batch."""
        return self._counters.read().drop("last_seq", "based_on")

    def _advanced(self, new_steps: DataFrame) -> DataFrame:
        """Return updated counters for runs whose stored counters do not yet include these steps."""
        steps_version = self._steps.version()
        stored_counters = self._counters.matching(new_steps)
        if self._counters.exists():
            stored_counters = materialize(stored_counters, "counters")
        return (
            update_run_counters(
                stored_counters,
                new_steps,
                lambda runs: self._steps.matching(runs, _RUN),
            )
            .join(
                stored_counters.filter(F.col("based_on") == steps_version),
                _RUN,
                "left_anti",
            )
            .withColumn("based_on", F.lit(steps_version).cast("bigint"))
        )
