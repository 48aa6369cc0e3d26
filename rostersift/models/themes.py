"""Cluster unreplied conversations into themes using k-means on TF-IDF vectors."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostersift.functions.text import distinct_words
from rostersift.models.classifier import collect_terms
from rostersift.operators import inbox
from rostersift.operators.keyed import skew_join, top_per_key
from rostersift.schemas import CONVERSATION_KEY
from rostersift.sources.scratch import materialize, scratch_scope

NO_THEME = 0
NO_THEME_LABEL = "(no telling words)"
WORDS_PER_LABEL = 6
HASH_BUCKETS = 2**15


def cluster_unreplied_conversations(
    messages: DataFrame, accounts: DataFrame, theme_count: int = 10
) -> DataFrame:
    """Return one row per unreplied conversation, with its most frequent sender and its theme.

    Only stop words are removed; there is no minimum word frequency. ``theme`` lists the theme's
    highest-weighted words. ``theme_size`` counts its conversations across all accounts, and
    ``persistent_share`` is the fraction of those in which a sender reached the removal threshold.
    Conversations with no words get theme 0. Fewer than ``theme_count`` themes are returned if
    there are not enough distinct texts.
    """
    top_sender = F.min(F.struct(-F.col("from_count"), "from_name"))["from_name"]
    conversations = (
        inbox.find_unreplied_senders(messages, accounts)
        .groupBy(CONVERSATION_KEY)
        .agg(top_sender.alias("from_name"), F.max("from_count").alias("from_count"))
    )
    with scratch_scope(messages.sparkSession) as materialize_result:
        words = materialize(
            _tokenize_conversations(messages, accounts), "conversation-words"
        )
        assignments = materialize(_cluster(words, theme_count), "clustered")
        with_theme = conversations.join(assignments, CONVERSATION_KEY, "left").fillna(
            NO_THEME, "theme_id"
        )
        with_theme = materialize_result(with_theme, "conversation-themes")
        labels = materialize_result(
            _build_theme_labels(words, assignments), "theme-labels"
        )

    theme_stats = with_theme.groupBy("theme_id").agg(
        F.count("*").alias("theme_size"),
        F.avg((F.col("from_count") >= inbox.MIN_MESSAGES).cast("int")).alias(
            "persistent_share"
        ),
    )
    # Safe to broadcast: at most theme_count + 1 rows.
    themes = F.broadcast(
        labels.join(theme_stats, "theme_id", "right").fillna(NO_THEME_LABEL, "theme")
    )
    return with_theme.join(themes, "theme_id").select(
        *conversations.columns, *themes.columns
    )


def _tokenize_conversations(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per distinct non-stop word in the full text of each unreplied conversation."""
    words = distinct_words(F.concat_ws(" ", "subject", "content")).alias("words")
    return (
        inbox.find_unreplied_messages(messages, accounts, words)
        .select(*CONVERSATION_KEY, F.explode_outer("words").alias("word"))
        .filter(~F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .distinct()
    )


def _cluster(words: DataFrame, theme_count: int) -> DataFrame:
    """Assign a 1-based ``theme_id`` to each conversation that has words."""
    documents = words.groupBy(CONVERSATION_KEY).agg(
        collect_terms(F.col("word")).alias("terms")
    )
    documents = materialize(
        documents.sortWithinPartitions(CONVERSATION_KEY), "conversation-terms"
    )
    if theme_count == 1 or documents.isEmpty():
        return documents.select(*CONVERSATION_KEY, F.lit(1).alias("theme_id"))
    model = Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="counts", numFeatures=HASH_BUCKETS),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
            # The block solver fails when there are fewer distinct vectors than clusters.
            KMeans(k=theme_count, seed=0, maxIter=15, tol=0.01, solver="row"),
        ]
    ).fit(documents)
    theme_id = (F.col("prediction") + 1).alias("theme_id")
    return model.transform(documents).select(*CONVERSATION_KEY, theme_id)


def _build_theme_labels(words: DataFrame, assignments: DataFrame) -> DataFrame:
    """Label each theme with its top words by TF-IDF weight.

    Words that occur in every conversation are used only if the theme has no others.
    """
    # Window partitions are small: each word has at most one row per theme.
    idf = F.log(assignments.count() / F.sum("count").over(Window.partitionBy("word")))
    word_weights = (
        skew_join(words, assignments, CONVERSATION_KEY)
        .groupBy("theme_id", "word")
        .count()
        .withColumn("weight", F.col("count") * idf)
    )
    top_words = top_per_key(
        word_weights, ["theme_id"], [F.desc("weight"), "word"], WORDS_PER_LABEL
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("ordinal", "word", "weight")))
    informative_words = F.filter(ranked_words, lambda x: x["weight"] > 0)
    label_words = F.when(F.max("weight") > 0, informative_words).otherwise(ranked_words)
    return top_words.groupBy("theme_id").agg(
        F.array_join(label_words["word"], ", ").alias("theme")
    )
