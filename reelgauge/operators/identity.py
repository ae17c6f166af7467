"""Link accounts by shared or reused display names to show where aggregating by name merges or splits creators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.operators.components import connected_components
from reelgauge.operators.joins import skew_aware_join
from reelgauge.workspace import checkpoint


def creator_identity_groups(stored_videos: DataFrame) -> DataFrame:
    """Assign each ``owner_mid`` to the group of accounts transitively linked to it by shared display names.

    Each row has ``group_mid``, the group's smallest account ID, and the group's account count, name count and views.
    Null and empty names create no links. Accounts sharing a name are linked to the smallest account ID rather than
    pairwise, so a placeholder name shared by a million closed accounts adds only a million edges.
    """
    account_names = checkpoint(
        stored_videos.filter(F.col("owner_mid").isNotNull())
        .groupBy("owner_mid", F.nullif("owner_name", F.lit("")).alias("name"))
        .agg(F.sum("view_count").alias("views"))
    )
    shared_names = checkpoint(
        account_names.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("owner_mid").alias("first_mid"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    linked = skew_aware_join(
        account_names, shared_names, ["name"], spread_by="owner_mid", how="left"
    )
    edges = linked.select(F.col("owner_mid").alias("a"), F.col("first_mid").alias("b"))
    components = connected_components(edges).withColumnRenamed("node", "owner_mid")

    # Count each name only under its smallest account ID, so group name counts can be summed without another distinct.
    is_primary_account = F.col("name").isNotNull() & (
        F.coalesce("first_mid", "owner_mid") == F.col("owner_mid")
    )
    accounts = checkpoint(
        linked.groupBy("owner_mid")
        .agg(
            F.count_if(is_primary_account).alias("names"), F.sum("views").alias("views")
        )
        .join(components, "owner_mid", "left")
        .withColumn("component", F.coalesce("component", "owner_mid"))
    )
    groups = checkpoint(
        accounts.groupBy("component").agg(
            F.min("owner_mid").alias("group_mid"),
            F.count("*").alias("account_count"),
            F.sum("names").alias("name_count"),
            F.sum("views").alias("group_views"),
        )
    )
    members = accounts.select("owner_mid", "component")
    return skew_aware_join(
        members, groups, ["component"], load="account_count", spread_by="owner_mid"
    ).drop("component")
