"""Report the ledger counts before and after each cleanup run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.functions.statuses import FAILED, NOT_CONNECTED, SUCCESS, is_finished
from rostersift.operators.keyed import skew_join
from rostersift.operators.ordered import with_window_columns, hot_key_blocks
from rostersift.schemas import ACCOUNT_KEY
from rostersift.sources.scratch import materialize

RUN_ACCOUNT_KEY = ["run_id", "account_id"]
# ``last_seq`` is each row's high-water mark of processed attempts, which makes replays idempotent.
RUN_REPORT_SCHEMA = """
    run_id bigint, account_id bigint, outstanding_before bigint, writes bigint,
    outstanding_after bigint, success bigint, failed bigint, not_connected bigint,
    last_seq bigint"""

_STATUSES = (SUCCESS, FAILED, NOT_CONNECTED)
_COUNTS = ("outstanding", *_STATUSES)


def build_run_report_upserts(
    attempts: DataFrame,
    applied_writes: DataFrame,
    opening_totals: DataFrame,
    reports: DataFrame,
) -> DataFrame:
    """Build the rows to upsert into the existing ``reports`` for runs with new attempts.

    ``attempts`` holds the attempts up to the end of each run, ``applied_writes`` their
    ``get_applied_writes`` result, and ``opening_totals`` the ledger totals before those writes.
    Each write moves one ledger row between counts, so running totals over an account's attempts
    give its ledger counts at any point, even when its runs overlap.
    """
    deltas = materialize(
        _compute_count_deltas(attempts, applied_writes), "ledger-moves"
    )
    order = [F.col("seq")]
    sum_columns = {f"{name}_so_far": F.col(name) for name in _COUNTS}
    block = hot_key_blocks(deltas, ACCOUNT_KEY, order)
    running_totals = with_window_columns(
        deltas, ACCOUNT_KEY, order, block, totals=sum_columns
    )

    previous_reports = reports.select(*RUN_ACCOUNT_KEY, F.struct("*").alias("earlier"))
    delta_before_attempt = F.col("outstanding_so_far") - F.col("outstanding")
    changes = (
        skew_join(running_totals, previous_reports, RUN_ACCOUNT_KEY, "left")
        .filter(F.col("earlier").isNull() | (F.col("seq") > F.col("earlier.last_seq")))
        .groupBy(*RUN_ACCOUNT_KEY, "earlier")
        .agg(
            F.min_by(delta_before_attempt, "seq").alias("at_start"),
            *(F.max_by(f"{name}_so_far", "seq").alias(name) for name in _COUNTS),
            F.count_if("is_applied").alias("writes"),
            F.max("seq").alias("last_seq"),
        )
    )

    def add_opening_total(name: str, delta_column: str) -> Column:
        return F.zeroifnull(f"opening.{name}") + F.col(delta_column)

    opening = opening_totals.select(*ACCOUNT_KEY, F.struct(*_COUNTS).alias("opening"))
    outstanding_before = F.coalesce(
        "earlier.outstanding_before", add_opening_total("outstanding", "at_start")
    )
    return skew_join(changes, opening, ACCOUNT_KEY, "left").select(
        *RUN_ACCOUNT_KEY,
        outstanding_before.alias("outstanding_before"),
        (F.zeroifnull("earlier.writes") + F.col("writes")).alias("writes"),
        add_opening_total("outstanding", "outstanding").alias("outstanding_after"),
        *(add_opening_total(name, name).alias(name) for name in _STATUSES),
        "last_seq",
    )


def _compute_count_deltas(attempts: DataFrame, applied_writes: DataFrame) -> DataFrame:
    """Return each attempt's ``is_applied`` flag and its delta for each ledger count."""

    def indicator(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    new_status = F.col("status")
    old_status = F.col("replaced_status")
    writes = applied_writes.select(
        F.col("attempt_seq").alias("seq"), new_status, old_status
    )
    return (
        attempts.select("seq", *RUN_ACCOUNT_KEY)
        .distinct()
        .join(writes, "seq", "left")
        .select(
            "seq",
            *RUN_ACCOUNT_KEY,
            new_status.isNotNull().alias("is_applied"),
            (-indicator(is_finished(new_status))).alias("outstanding"),
            *(
                (indicator(new_status == name) - indicator(old_status == name)).alias(
                    name
                )
                for name in _STATUSES
            ),
        )
    )
