"""The variable catalog and saved groups as ordinary tables.

The catalog lists registered variables (name, unit, description, system); a
group is a saved list of variable names with a property map.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoframe.functions.values import like_any


def search_catalog(catalog: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Catalog entries whose name matches any LIKE pattern, in all systems, each
    distinct entry once. No match is an empty result, not an error."""
    if isinstance(patterns, str):
        patterns = [patterns]
    return (
        catalog.where(like_any("name", patterns))
        .select("name", "unit", "description", "system")
        .distinct()
    )


def group_members(groups: DataFrame, names: Optional[Sequence[str]] = None) -> DataFrame:
    """One row per distinct (group, variable) of the chosen groups (all by default).

    A group with an empty list gives one row with a null variable; a name listed
    twice gives one row. Properties are carried unchanged.
    """
    g = groups
    if names is not None:
        g = g.where(F.col("group_name").isin(list(names)))
    exploded = g.select(
        "group_name", F.explode_outer(F.array_distinct("variables")).alias("variable"), "properties"
    )
    return exploded.select("group_name", "variable", "properties")


def group_union_members(groups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct variable names across all groups, with the number of groups
    listing each and whether the catalog knows the name in any system."""
    members = groups.select("group_name", F.explode(F.array_distinct("variables")).alias("variable"))
    members = members.where(F.col("variable").isNotNull())
    counted = members.groupBy("variable").agg(F.count_distinct("group_name").alias("n_groups"))
    known = catalog.select(F.col("name").alias("variable")).distinct().withColumn("_known", F.lit(True))
    return counted.join(known, "variable", "left").select(
        "variable", "n_groups", F.coalesce("_known", F.lit(False)).alias("in_catalog")
    )


def resolve_variables(catalog: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """(system, variable) pairs of the catalog entries matching any pattern."""
    return (
        catalog.where(like_any("name", patterns))
        .select("system", F.col("name").alias("variable"))
        .distinct()
    )
