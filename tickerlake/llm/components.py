"""Connected components whose rounds are kept in a workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerlake.llm.storage import Workspace
from tickerlake.operators import components


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every linked node; the component is the smallest node that links reach."""
    return components.connected_components(links, lambda table: work.keep(table, "links"), work.drop)
