"""Null-safe joins for nullable keys such as vendor IDs, and key-based filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.session import materialize

# Broadcasting this many keys of a few numeric columns each takes about 200 MB.
_MAX_BROADCAST_KEYS = 3_000_000


class KeyFilter:
    """Filter a table that is expensive to shuffle against materialized `rows` of numeric keys.

    Uses a broadcast join for up to `_MAX_BROADCAST_KEYS` keys, and a shuffle join above that.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]) -> None:
        key_metrics = Observation()
        self.rows = materialize(rows.observe(key_metrics, F.count("*").alias("keys")))
        keys = self.rows.select(*key)
        self._keys = (
            F.broadcast(keys)
            if key_metrics.get["keys"] <= _MAX_BROADCAST_KEYS
            else keys
        )

    def listed(self, df: DataFrame) -> DataFrame:
        return df.join(self._keys, self._keys.columns, "semi")

    def unlisted(self, df: DataFrame) -> DataFrame:
        return df.join(self._keys, self._keys.columns, "anti")


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join without duplicating key columns.

    No join strategy is forced. Spark broadcasts `right` only once it is known to be small, and
    otherwise splits skewed partitions across multiple tasks.
    """
    aliases = {key: f"right_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
