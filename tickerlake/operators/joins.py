"""Join helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake import settings
from tickerlake.lineage import cut_lineage


def broadcast_if_small(df: DataFrame, max_rows: int = settings.MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark df for broadcast only after proving it has at most max_rows rows.

    df is computed once, into the checkpoint folder where one is configured, and
    counted there. Beyond the bound it is returned unmarked, and Spark plans a shuffle
    join, with adaptive execution splitting skewed keys.
    """
    df = cut_lineage(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
