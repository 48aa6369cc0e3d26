"""Identity resolution: group profile URLs that share a name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.functions.urls import DEFAULT_SITE, Site, absolute_url, is_profile_url
from rostersift.operators.components import connected_components
from rostersift.operators.contacts import get_named_urls
from rostersift.operators.keyed import skew_join
from rostersift.schemas import ACCOUNT_URL_KEY, SENDER_KEY
from rostersift.sources.scratch import materialize


def resolve_identity_groups(
    messages: DataFrame, contacts: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Group each account's URLs linked transitively by shared names, for review as one person.

    Each message and contact pairs a name with a normalized URL. A name's URLs are linked to its
    minimum URL (the anchor) rather than pairwise, so a name with n URLs needs only O(n) edges. Each
    group is identified by its minimum URL and includes its distinct URL and name counts.
    """
    url = F.col("url")
    name_url_pairs = (
        get_named_urls(contacts)
        .union(messages.select("account_id", "sender", "sender_url"))
        .filter(F.col("from_name").isNotNull() & is_profile_url(url, site))
        .withColumn("url", absolute_url(url, site))
    )
    names = name_url_pairs.groupBy(SENDER_KEY).agg(
        F.min(url).alias("anchor"), (F.min(url) < F.max(url)).alias("is_shared")
    )
    names = materialize(names, "name-anchors")
    edges = (
        skew_join(name_url_pairs.distinct(), names.filter("is_shared"), SENDER_KEY)
        .filter(url != F.col("anchor"))
        .select("account_id", url.alias("node"), F.col("anchor").alias("neighbour"))
    )
    components = connected_components(edges, ["account_id"]).withColumnRenamed(
        "node", "url"
    )

    # Count each name once, at its anchor URL.
    anchors = names.select(
        "account_id", F.col("anchor").alias("url"), F.lit(1).alias("names")
    )
    members = (
        anchors.unionByName(components, allowMissingColumns=True)
        .groupBy(ACCOUNT_URL_KEY)
        .agg(
            F.count("names").alias("names"),
            F.coalesce(F.min("component"), url).alias("group_url"),
        )
    )
    return _describe_groups(materialize(members, "group-members"))


def _describe_groups(members: DataFrame) -> DataFrame:
    group_key = ["account_id", "group_url"]
    group_counts = members.groupBy(group_key).agg(
        F.count("*").alias("url_count"), F.sum("names").alias("name_count")
    )
    members_with_counts = skew_join(members, group_counts, group_key)
    return members_with_counts.select(
        *ACCOUNT_URL_KEY, "group_url", "url_count", "name_count"
    )
