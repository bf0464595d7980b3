"""Catalog and group lookups.

* ``search_catalog`` - catalog entries matching name patterns, in all systems.
* ``group_members`` - one row per member of each saved group.
* ``group_union_members`` - distinct members across groups, with catalog presence.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from chronoframe.sources import catalog as C
from chronoframe.sources.tables import read_table

#: Name patterns of the standard catalog search: position monitors and facility variables.
SEARCH_PATTERNS = ("%.BPM%:POS_%", "OPS:%")


def search_catalog(spark: SparkSession, root: str, *, patterns: Sequence[str] = SEARCH_PATTERNS) -> DataFrame:
    """Distinct catalog entries matching any of ``patterns``."""
    return C.search_catalog(read_table(spark, root, "signal_catalog"), patterns)


SEARCH_CATALOG_SQL = r"""
SELECT DISTINCT name, unit, description, system FROM signal_catalog
WHERE name LIKE '%.BPM%:POS_%' ESCAPE '\' OR name LIKE 'OPS:%' ESCAPE '\'
"""


def group_members(spark: SparkSession, root: str, *, names: Optional[Sequence[str]] = None) -> DataFrame:
    """Members and properties of the named groups (all groups by default)."""
    return C.group_members(read_table(spark, root, "signal_groups"), names)


GROUP_MEMBERS_SQL = """
SELECT DISTINCT group_name, variable, properties FROM (
  SELECT group_name, unnest(CASE WHEN len(variables) = 0 THEN [NULL]::VARCHAR[] ELSE variables END) AS variable,
         properties
  FROM signal_groups)
"""


def group_union_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct members across all groups, how many groups list each, and whether
    the catalog knows the name."""
    return C.group_union_members(
        read_table(spark, root, "signal_groups"), read_table(spark, root, "signal_catalog")
    )


GROUP_UNION_MEMBERS_SQL = """
WITH m AS (SELECT DISTINCT group_name, unnest(variables) AS variable FROM signal_groups)
SELECT variable, count(*) AS n_groups,
       variable IN (SELECT name FROM signal_catalog) AS in_catalog
FROM m WHERE variable IS NOT NULL GROUP BY variable
"""
