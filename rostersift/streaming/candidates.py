"""Incrementally update the removal candidates as messages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rostersift.operators import inbox
from rostersift.operators.contacts import get_named_urls
from rostersift.operators.keyed import skew_join
from rostersift.schemas import ACCOUNT_KEY, CONVERSATION_KEY, SENDER_KEY
from rostersift.sources import lookups
from rostersift.sources.scratch import temporary_copy
from rostersift.sources.stored_table import StoredTable
from rostersift.streaming.sink import for_each_batch

_CONVERSATION_SCHEMA = "account_id bigint, conversation_id string"
_CANDIDATE_SCHEMA = f"{_CONVERSATION_SCHEMA}, from_name string, url string, from_count bigint, withdrawn boolean"


class LiveCandidates:
    """A stored candidate list, maintained from a stream of messages.

    The streaming state is one count per conversation and sender. A message from the owner, however
    late it arrives, permanently marks the conversation as answered and withdraws its candidates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        key = [*CONVERSATION_KEY, "from_name", "url"]
        self._candidates = StoredTable(
            spark, f"{folder}/candidates", _CANDIDATE_SCHEMA, key
        )
        self._answered = StoredTable(
            spark, f"{folder}/answered", _CONVERSATION_SCHEMA, CONVERSATION_KEY
        )

    def follow(
        self,
        messages: DataFrame,
        contacts: DataFrame,
        accounts: DataFrame,
        checkpoint: str,
        every: str | None = None,
        min_messages: int = inbox.MIN_MESSAGES,
    ) -> StreamingQuery:
        """Start updating the list on each micro-batch. ``contacts`` and ``accounts`` are static."""

        def process_batch(batch_df: DataFrame) -> None:
            # Materialize the batch so that repeated reads do not rerun the state update. This also
            # restores adaptive query execution, which Spark disables in stateful streaming queries.
            with temporary_copy(self._candidates.spark, batch_df) as counts:
                answered = inbox.filter_from_owner(counts, accounts).select(
                    CONVERSATION_KEY
                )
                withdrawals = self._withdrawals(self._answered.add(answered))
                frequent_senders = counts.filter(F.col("from_count") >= min_messages)
                candidates = self._listings(
                    inbox.filter_known_accounts(frequent_senders, accounts), contacts
                )
                self._candidates.add(candidates.unionByName(withdrawals))

        return for_each_batch(
            inbox.count_messages_by_sender(messages), process_batch, checkpoint, every
        )

    def read(self) -> DataFrame:
        """Return the active candidates as of the last completed micro-batch."""
        return self._candidates.read().filter(~F.col("withdrawn")).drop("withdrawn")

    def _withdrawals(self, answered: DataFrame) -> DataFrame:
        active_candidates = self._candidates.matching(
            answered, CONVERSATION_KEY
        ).filter(~F.col("withdrawn"))
        return active_candidates.withColumn("withdrawn", F.lit(True))

    def _listings(self, frequent_senders: DataFrame, contacts: DataFrame) -> DataFrame:
        answered = self._answered.matching(frequent_senders)
        unanswered_senders = skew_join(
            frequent_senders, answered, CONVERSATION_KEY, "left_anti"
        )
        sender_keys = frequent_senders.select(SENDER_KEY).distinct()
        contacts = lookups.near(contacts, frequent_senders.select(ACCOUNT_KEY))
        urls = skew_join(get_named_urls(contacts), sender_keys, SENDER_KEY).distinct()
        return skew_join(unanswered_senders, urls, SENDER_KEY).withColumn(
            "withdrawn", F.lit(False)
        )
