"""Build samples by splitting training table journeys into an observed history and target delays.

Positions are zero-based. For a cut at ``s``, the history covers the positions before ``s`` and the targets are the
arrival delays after ``s``. Position ``s`` is excluded from both: the train is en route to that stop at forecast time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.functions.draws import DEFAULT_SEED, draw
from railcast.operators.packing import pack
from railcast.sources.schemas import FEATURES

SAMPLE_KEY = ["source_id", "journey_id"]
DELAY = "arrival_delay_seconds"
MIN_SAMPLE_STOPS = 10
MIN_HISTORY = 3
MIN_TARGETS = 5
GAP = 1

SAMPLE_WINDOW = f"PARTITION BY {', '.join(SAMPLE_KEY)} ORDER BY current_stop_number"
_LAST_CUT = f"n_stops - {MIN_TARGETS + GAP}"


def feature_vector(
    data_type: str = "float", features: Sequence[str] = FEATURES
) -> Column:
    """Assemble ``features`` into an array column, preserving their order."""
    return F.expr(f"array({', '.join(f'{data_type}({name})' for name in features)})")


def journey_sizes(df: DataFrame) -> DataFrame:
    """Return one row per journey with its stop count, ``n_stops``."""
    return df.groupBy(*SAMPLE_KEY).agg(F.expr("int(count(*)) AS n_stops"))


def pack_rows(
    df: DataFrame,
    columns: Iterable[str] = (),
    key: Sequence[str] = SAMPLE_KEY,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Collect delays and ``columns`` into arrays, one row per journey; ``features`` defines the feature matrix."""
    with_vectors = df.withColumn("features", feature_vector(features=features))
    return pack(with_vectors, key, "current_stop_number", [DELAY, *columns])


def filter_by_min_stops(
    journeys: DataFrame, min_stops: int = MIN_SAMPLE_STOPS
) -> DataFrame:
    """Keep journeys with enough stops to produce a sample."""
    return journeys.where(f"n_stops >= {min_stops}")


def random_cut(seed: int = DEFAULT_SEED) -> Column:
    """Sample uniformly from the cuts that leave enough history and targets; null if ``n_stops`` is too small."""
    n_valid_cuts = F.expr(
        f"if(n_stops >= {MIN_SAMPLE_STOPS}, {_LAST_CUT} - {MIN_HISTORY} + 1, NULL)"
    )
    return (F.pmod(draw("cut", seed, *SAMPLE_KEY), n_valid_cuts) + MIN_HISTORY).cast(
        "int"
    )


def midpoint_cut() -> Column:
    """Return the midpoint of the first and last valid cuts; null if ``n_stops`` is too small."""
    return F.expr(
        f"if(n_stops >= {MIN_SAMPLE_STOPS}, int(({_LAST_CUT} + {MIN_HISTORY}) DIV 2), NULL)"
    )


def with_random_cut(journeys: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``cut`` column computed by ``random_cut``."""
    return journeys.withColumn("cut", random_cut(seed))


def with_midpoint_cut(journeys: DataFrame) -> DataFrame:
    """Keep journeys with enough stops and add ``midpoint_cut`` as ``cut``, for reproducible reports."""
    return filter_by_min_stops(journeys).withColumn("cut", midpoint_cut())


def explode_cuts(journeys: DataFrame) -> DataFrame:
    """Explode each journey with enough stops into one row per valid ``cut``."""
    return filter_by_min_stops(journeys).selectExpr(
        "*", f"explode(sequence({MIN_HISTORY}, {_LAST_CUT})) AS cut"
    )


def history_slice_sql(column: str) -> str:
    """Return the SQL expression for the history slice of an array ``column``."""
    return f"slice({column}, 1, cut)"


def target_slice_sql(column: str, gap: int = GAP) -> str:
    """Return the SQL expression for the target slice of an array ``column``."""
    return f"slice({column}, cut + {gap} + 1, n_stops)"


def to_samples(journeys: DataFrame, gap: int = GAP) -> DataFrame:
    """Split packed journeys at their ``cut``, skipping ``gap`` stops from that position.

    The delay array produces ``target`` and the ``last_delay`` before the cut, and ``features`` produces ``history``.
    All other arrays are sliced to the target positions, which are numbered by a one-based ``horizon`` array.
    """
    columns = []
    for name, data_type in journeys.dtypes:
        if name == DELAY:
            columns += [
                f"get({DELAY}, cut - 1) AS last_delay",
                f"{target_slice_sql(DELAY, gap)} AS target",
            ]
        elif name == "features":
            columns.append(f"{history_slice_sql(name)} AS history")
        else:
            columns.append(
                f"{target_slice_sql(name, gap)} AS {name}"
                if data_type.startswith("array")
                else name
            )
    return journeys.selectExpr(
        *columns, f"sequence(1, n_stops - cut - {gap}) AS horizon"
    )


def with_previous_delays(samples: DataFrame) -> DataFrame:
    """Add ``previous_delay``: the actual targets lagged by one position, starting with ``last_delay``."""
    return samples.selectExpr(
        "*",
        "slice(array_prepend(target, last_delay), 1, size(target)) AS previous_delay",
    )


def summarize_at_every_cut(df: DataFrame) -> DataFrame:
    """Compute cumulative delay statistics and the latest features per journey and valid cut in one running window."""
    running_window = f"OVER ({SAMPLE_WINDOW} ROWS UNBOUNDED PRECEDING)"
    running_stats = df.selectExpr(
        "*",
        f"count(*) OVER ({SAMPLE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n_stops",
        f"row_number() OVER ({SAMPLE_WINDOW}) AS cut",
        f"first({DELAY}) {running_window} AS first_delay",
        f"min({DELAY}) {running_window} AS min_delay",
        f"max({DELAY}) {running_window} AS max_delay",
        f"avg({DELAY}) {running_window} AS mean_delay",
    )
    cuts = filter_by_min_stops(running_stats).where(
        f"cut BETWEEN {MIN_HISTORY} AND {_LAST_CUT}"
    )
    return cuts.withColumn("last_features", feature_vector("double")).selectExpr(
        *SAMPLE_KEY,
        "cut",
        "first_delay",
        f"{DELAY} AS last_delay",
        "min_delay",
        "max_delay",
        "mean_delay",
        f"(double({DELAY}) - first_delay) / (cut - 1) AS delay_trend",
        "last_features",
    )
