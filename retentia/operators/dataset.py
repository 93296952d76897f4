"""The current one-row-per-customer dataset and its column profile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import defaults
from ..functions.stats import adjusted_skewness, nonzero_percent
from ..functions.text import quote_identifier
from ..functions.times import ntz_lit
from ..schemas import DATASET_KEY_COLUMNS
from .ranks import exact_percentiles

#: Cells of a wide table that are laid out at a time.
_BATCH_CELLS = 2_000_000
PROFILE_COLUMNS = (
    "metric_name",
    "count",
    "nonzero",
    "mean",
    "std",
    "skew",
    "min",
    *defaults.PROFILE_QUANTILE_COLUMNS,
    "max",
)


def latest_metric_time(metric_values: DataFrame) -> str:
    """The newest ``metric_time`` over all rows, as text; ``ValueError`` when there are none.

    Only this one value reaches the driver; it is used as a literal afterwards.
    """
    row = metric_values.agg(F.max("metric_time").cast("string").alias("t")).first()
    if row is None or row["t"] is None:
        raise ValueError("no stored metric rows: the latest metric time is undefined")
    return row["t"]


def active_accounts(action_log: DataFrame, latest: str, lookback_days: int = defaults.ACTIVE_LOOKBACK_DAYS) -> DataFrame:
    """Distinct accounts with an event at or after ``latest - lookback`` (no upper bound)."""
    since = ntz_lit(latest) - F.expr(f"INTERVAL {int(lookback_days)} DAYS")
    return action_log.where(F.col("event_time") >= since).select("account_id").distinct()


def latest_metrics(metric_values: DataFrame, metric_names: DataFrame, active: DataFrame, latest: str) -> DataFrame:
    """Long-form named metric rows at the latest time for active accounts."""
    return (
        metric_values.where(F.col("metric_time") == ntz_lit(latest))
        .join(metric_names, "metric_name_id")
        .join(active, "account_id", "left_semi")
        .select(
            "account_id",
            "metric_time",
            "metric_name",
            F.col("metric_value").cast("double").alias("metric_value"),
        )
    )


def check_dataset_names(names: list[str], others=DATASET_KEY_COLUMNS) -> None:
    """``ValueError`` if the names can't all be columns beside the ``others``."""
    if not names:
        raise ValueError("no metric rows of active accounts at the latest metric time")
    clash = sorted(n for n in names if n.lower() in others)
    if clash:
        raise ValueError(f"metric names clash with key columns: {clash}")
    seen: dict[str, str] = {}
    for n in names:
        other = seen.setdefault(n.lower(), n)
        if other != n:
            raise ValueError(f"metric names differ only in case: {other!r} and {n!r}")


def metric_columns(cells: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """One row per ``keys``, with the average of each metric in ``names`` as a double column; a missing cell is 0.

    ``cells`` holds the keys, ``metric_name`` and ``metric_value``. The cells of a row travel together as two
    lists and are laid out once, so the work grows with the stored cells and not with rows times metrics.
    """
    averages = cells.groupBy(*keys, "metric_name").agg(F.avg(F.col("metric_value").cast("double")).alias("_value"))
    cell = F.struct(F.coalesce("metric_name", F.lit("")).alias("name"), F.coalesce("_value", F.lit(0.0)).alias("value"))
    rows = averages.groupBy(*keys).agg(F.collect_list(cell).alias("_cells"))
    rows = rows.select(*keys, F.col("_cells.name").alias("_names"), F.col("_cells.value").alias("_values"))
    schema = T.StructType([*rows.select(*keys).schema.fields, *[T.StructField(n, T.DoubleType()) for n in names]])

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = pa.array(names)
        step = max(1, _BATCH_CELLS // len(names))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                found = batch.column(len(keys))
                place = pc.index_in(found.flatten(), columns)
                known = pc.is_valid(place).to_numpy(zero_copy_only=False)
                row = pc.list_parent_indices(found).to_numpy(zero_copy_only=False)[known]
                dense = np.zeros((len(names), batch.num_rows))
                dense[place.drop_null().to_numpy(), row] = batch.column(len(keys) + 1).flatten().to_numpy()[known]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], *map(pa.array, dense)], names=[*keys, *names])

    return rows.mapInArrow(lay_out, schema)


def current_dataset(latest_long: DataFrame, latest: str, materialize: bool = True) -> DataFrame:
    """Pivot long metric rows to one row per account, one double column per metric name.

    Columns follow ascending binary name order; a missing cell is 0. The names (bounded by
    the metric dictionary) are collected first. With ``materialize`` (and a checkpoint
    folder configured) the long rows are checkpointed first, so the metric scan and the
    active-account join behind them run once for both steps.
    """
    if materialize and latest_long.sparkSession.sparkContext.getCheckpointDir():
        latest_long = latest_long.checkpoint(eager=True)
    names = sorted(
        r[0] for r in latest_long.select("metric_name").distinct().collect() if r[0] is not None
    )
    check_dataset_names(names)
    return metric_columns(latest_long, ["account_id"], names).select(
        "account_id",
        ntz_lit(latest).alias("last_metric_time"),
        *[F.col(quote_identifier(n)) for n in names],
    )


def profiled_columns(dataset: DataFrame, n_keys: int = len(DATASET_KEY_COLUMNS)) -> list[str]:
    return dataset.columns[n_keys:]


def _long_values(dataset: DataFrame, columns: list[str]) -> DataFrame:
    if not columns:
        raise ValueError("the dataset has no metric columns to profile")
    wide = dataset.select(
        *[F.col(quote_identifier(c)).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]
    )
    long = wide.unpivot([], [f"c{i}" for i in range(len(columns))], "_col", "value")
    return long.select(
        (F.substring("_col", 2, 10).cast("int")).alias("_ord"), F.col("value")
    )


def dataset_stats(
    dataset: DataFrame,
    n_keys: int = len(DATASET_KEY_COLUMNS),
    approximate_rank_error: float | None = None,
) -> DataFrame:
    """Per column after the key columns: count, percent non-zero, mean, sample deviation,
    bias-adjusted skew, min, five percentiles and max, in column order.

    Booleans are profiled as 1.0 and 0.0. Exact percentiles interpolate linearly at
    ``q*(n-1)``; the distinct values are sorted over all tasks for them, however many there are.
    With ``approximate_rank_error`` set, percentiles come from a fixed-size sketch with that rank
    error instead, in a single pass.
    """
    columns = profiled_columns(dataset, n_keys)
    long = _long_values(dataset, columns)
    v = F.col("value")
    sketch = []
    if approximate_rank_error is not None:
        accuracy = int(max(100, round(4.0 / approximate_rank_error)))
        sketch = [F.percentile_approx(v, list(defaults.PROFILE_QUANTILES), accuracy).alias("percentiles")]
    agg = long.groupBy("_ord").agg(
        F.count(v).alias("count"),
        nonzero_percent(v).alias("nonzero"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        adjusted_skewness(v).alias("skew"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        *sketch,
    )
    if not sketch:
        agg = agg.join(exact_percentiles(long, "_ord", "value", defaults.PROFILE_QUANTILES), "_ord", "left")
    names = F.array(*[F.lit(c) for c in columns])
    return agg.orderBy("_ord").select(
        F.element_at(names, F.col("_ord") + 1).alias("metric_name"),
        "count",
        "nonzero",
        "mean",
        "std",
        "skew",
        "min",
        *[
            F.col("percentiles")[i].cast("double").alias(name)
            for i, name in enumerate(defaults.PROFILE_QUANTILE_COLUMNS)
        ],
        "max",
    )


def engagement_summary(stats: DataFrame) -> DataFrame:
    """Share of customers engaged, mean and maximum per profiled column."""
    return stats.select("metric_name", "nonzero", "mean", "max")


def dataset_shape(dataset: DataFrame, n_keys: int = len(DATASET_KEY_COLUMNS)) -> DataFrame:
    """Number of customers and of metric columns."""
    n_columns = len(profiled_columns(dataset, n_keys))
    return dataset.agg(
        F.count(F.lit(1)).alias("n_customers"), F.lit(n_columns).cast("int").alias("n_columns")
    )
