"""Training examples for predicting which opening messages go unanswered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.functions.text import distinct_words
from rostersift.models.classifier import categorical_term, collect_terms
from rostersift.operators import inbox
from rostersift.operators.keyed import skew_join
from rostersift.schemas import CONVERSATION_KEY

HASH_BUCKETS = 2**14


def build_opening_examples(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build one example per conversation not started by the owner, labelled ``unreplied``.

    The opening consists of all messages with the earliest timestamp. Features use only those
    messages, since nothing else is available at prediction time. The folder is excluded to avoid
    leakage: the owner assigns it later.
    """
    timestamped_messages = inbox.filter_attributed_messages(messages).dropna(
        subset="sent_at"
    )
    replies = (
        inbox.filter_from_owner(timestamped_messages, accounts)
        .groupBy(CONVERSATION_KEY)
        .agg(F.min("sent_at").alias("replied_at"))
    )
    incoming = (
        timestamped_messages.groupBy(CONVERSATION_KEY)
        .agg(F.min("sent_at").alias("opened_at"))
        .join(replies, CONVERSATION_KEY, "left")
        .withColumn("unreplied", F.col("replied_at").isNull())
        .filter(F.col("unreplied") | (F.col("replied_at") > F.col("opened_at")))
    )
    terms = F.concat(
        distinct_words(F.concat_ws(" ", "subject", "content")),
        F.array(
            categorical_term("has_subject", F.col("subject").isNotNull()),
            categorical_term("to_several", F.col("recipients").contains(",")),
            categorical_term("no_profile", F.col("sender_url").isNull()),
        ),
    )
    join_keys = [*CONVERSATION_KEY, "opened_at"]
    keyed_messages = timestamped_messages.withColumnRenamed("sent_at", "opened_at")
    return (
        skew_join(
            keyed_messages, inbox.filter_known_accounts(incoming, accounts), join_keys
        )
        .withColumn("term", F.explode(terms))
        .groupBy(*CONVERSATION_KEY, "unreplied", "opened_at")
        .agg(collect_terms(F.col("term")).alias("terms"))
    )
