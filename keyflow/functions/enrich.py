"""Text of an enriched purchase."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_enriched(purchase: Column, profile: Column) -> Column:
    """``Purchase=p,UserInfo=[u]`` when a profile matched (an empty one included),
    else ``Purchase=p,UserInfo=null`` without brackets."""
    return F.when(
        profile.isNotNull(),
        F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=["), profile, F.lit("]")),
    ).otherwise(F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo=null")))
