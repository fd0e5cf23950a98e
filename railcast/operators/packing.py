"""Convert between one row per stop and one row per journey, with an array for each stop column.

A journey is one run of one train, so its size is bounded regardless of data volume. It is the only group that is ever
collected in memory; stations, routes and months are not.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(
    stops: DataFrame,
    key: Sequence[str],
    order_col: str,
    columns: Iterable[str],
    *extra_aggs: str,
) -> DataFrame:
    """Aggregate by ``key`` into ``n_stops``, ``columns`` as arrays sorted by ``order_col``, and SQL ``extra_aggs``."""
    columns = list(dict.fromkeys(columns))
    fields = ", ".join(dict.fromkeys([order_col, *columns]))
    aggregates = [
        "int(count(*)) AS n_stops",
        f"sort_array(collect_list(struct({fields}))) AS _stops",
        *extra_aggs,
    ]
    packed = stops.groupBy(*key).agg(*map(F.expr, aggregates))
    return packed.selectExpr(
        "* EXCEPT (_stops)", *(f"_stops.{name} AS {name}" for name in columns)
    )


def unpack(journeys: DataFrame, *columns: str) -> DataFrame:
    """Explode ``columns`` to one row per stop, padding shorter arrays with nulls and repeating non-array values."""
    dtypes = dict(journeys.dtypes)
    array_cols = [name for name in columns if dtypes[name].startswith("array")]
    scalar_cols = [name for name in columns if name not in array_cols]
    stops = journeys.selectExpr(
        *scalar_cols, f"inline(arrays_zip({', '.join(array_cols)}))"
    )
    return stops.toDF(*scalar_cols, *array_cols).selectExpr(*columns)
