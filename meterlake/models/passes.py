"""Fit one small model per group in a few passes over data too large for a single task.

Each pass aggregates a group's rows into a bounded number of histogram cells. The iterative part of
the fit then runs on those cells, in one task per group. If the cells are too coarse to finish the
fit, another pass follows, restricted to the groups that have not converged.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.errors import ConvergenceError
from meterlake.operators.conform import union_all
from meterlake.operators.joins import join_null_safe
from meterlake.session import materialize


def fit_each_group(
    cells: DataFrame,
    keys: Sequence[str],
    fit: Callable[[dict[str, np.ndarray]], dict],
    result_schema: str,
) -> DataFrame:
    """Apply `fit` to each group, returning one row with its keys and `result_schema` columns."""
    schema = StructType(
        [*cells.select(*keys).schema, *StructType.fromDDL(result_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        arrays = {
            name: group[name].to_numpy()
            for name in group.column_names
            if name not in keys
        }
        row = {**{key: group[key][0].as_py() for key in keys}, **fit(arrays)}
        return pa.Table.from_pylist([row], arrow_schema)

    return cells.groupBy(*keys).applyInArrow(fit_group, schema)


def iterate_until_converged(
    df: DataFrame,
    keys: Sequence[str],
    initial_state: dict[str, Column],
    run_pass: Callable[[DataFrame], DataFrame],
    max_passes: int,
) -> DataFrame:
    """Repeat `run_pass` until every group converges, and return each group's final result.

    `run_pass` receives `df` with per-group state columns, initialized from `initial_state`. It
    returns one row per group with the keys, the new state, a `settled` flag and any results.
    """
    converged = []
    df_with_state = df.withColumns(initial_state)
    for _ in range(max_passes):
        results = materialize(run_pass(df_with_state))
        converged.append(results.where("settled"))
        unconverged = results.where("NOT settled").select(*keys, *initial_state)
        if unconverged.isEmpty():
            return union_all(converged).drop("settled")
        df_with_state = join_null_safe(df, unconverged, keys)
    raise ConvergenceError(f"some groups are still unsettled after {max_passes} passes")
