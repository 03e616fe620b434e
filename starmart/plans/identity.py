"""People behind several user ids: ids linked through a shared e-mail address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import WHITE_SPACE
from starmart.operators.graph import connected_components


def normalised_email(c: str = "user_email"):
    """E-mail as matched: trimmed of white space and lower-cased; empty text matches nothing."""
    e = F.lower(F.btrim(c, F.lit(WHITE_SPACE)))
    return F.when(e != "", e)


def user_identity_groups(users: DataFrame) -> DataFrame:
    """Each user id text with the smallest id of its e-mail-linked group and the group size."""
    pairs = users.where(F.col("user_id").isNotNull()).select("user_id", normalised_email().alias("email"))
    groups = connected_components(pairs, "user_id", "email")
    return groups.select("user_id", F.col("component").alias("group_id"),
                         F.col("component_size").alias("group_size"))
