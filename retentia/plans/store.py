"""The stored tables of the pipeline, kept as Parquet folders under one root.

``event_type`` and ``metric_name`` are the dictionaries, ``event`` the event log (partitioned
by month of the event) and ``metric`` the weekly metrics (partitioned by measurement day).
``loads`` records each committed delivery file and ``quarantine`` the delivered rows that could
not be loaded. A load by file writes the new events of all its files to ``delivered`` at once; those of a
file belong to the event log from the moment that the file is committed. ``_floors`` records, once at creation, the largest type and metric ids used by
the initial events and metrics and the number of those events, so that new ids never reuse an unregistered one
and a load reports its totals without scanning the whole log again.

A store may sit on a *base*: a folder of existing Parquet tables (``action_types``,
``action_log``, ``metric_names``, ``metric_values``) that it reads in place and never writes.
The store's tables are then the base rows plus the rows in its own folders, so an existing
event log of any size becomes a store without being copied. A metric refresh hides the base
rows of the (metric, date) slices it replaces through the small ``replaced`` table.

Rows are range-partitioned on the partition column followed by the key before writing: each
task covers a contiguous range and writes few files, and a busy month, day or account is split
over several tasks instead of one. Rows are only ever appended after an anti join on their key,
so repeating a load or a metric run adds nothing; the one exception is the metric refresh,
which overwrites the day partitions it covers. Every write is a single Spark job whose output
is committed at once, and rows that several steps use are staged first, so a run stopped midway can
simply be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

EVENT_SCHEMA = T.StructType(list(schemas.ACTION_LOG.fields) + [T.StructField("event_month", T.StringType())])
METRIC_SCHEMA = T.StructType(list(schemas.METRIC_VALUES.fields) + [T.StructField("metric_date", T.DateType())])
LOADS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_invalid", T.LongType()),
        T.StructField("n_added", T.LongType()),
        T.StructField("load", T.StringType()),
    ]
)
# Events of delivery files; ``load`` and ``source_file`` say which commit they wait for.
DELIVERED_SCHEMA = T.StructType(
    [T.StructField("load", T.StringType()), T.StructField("source_file", T.StringType()), *EVENT_SCHEMA.fields]
)
FLOORS_SCHEMA = "kind string, value bigint"
REPLACED_SCHEMA = T.StructType(
    [T.StructField("metric_name_id", T.LongType()), T.StructField("metric_time", T.TimestampNTZType())]
)
REPLACED_KEY_SCHEMA = T.StructType([T.StructField("account_id", T.StringType()), *REPLACED_SCHEMA.fields])
UPDATES_SCHEMA = "update string, state string"
QUARANTINE_SCHEMA = (
    "source_file string, line_no bigint, reason string, account_id string, event_time string, event_type string"
)
# Base tables a store can sit on, and the schema each is read with.
BASE_TABLES = {
    "action_types": schemas.ACTION_TYPES,
    "action_log": schemas.ACTION_LOG,
    "metric_names": schemas.METRIC_NAMES,
    "metric_values": schemas.METRIC_VALUES,
}


def _event_month(ts):
    return F.date_format(ts, "yyyy-MM")


class ChurnStore:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else self._recorded_base()

    # Layout ------------------------------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, path: str) -> bool:
        """Whether a folder exists, asked of the file system on the driver (no Spark job)."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def _read(self, table: str, schema) -> DataFrame:
        """A table of the store; one that nothing has been written to yet reads as empty.

        Spark knows the size of an empty range, but not that of rows made in Python. It can thus tell that a
        dictionary is small, and doesn't gather all events of a type in one task to name them.
        """
        if not self._exists(self.path(table)):
            fields = self.spark.createDataFrame([], schema).schema
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _recorded_base(self) -> str | None:
        if not self._exists(self.path("_base")):
            return None
        rows = self.spark.read.text(self.path("_base")).collect()
        return rows[0][0] if rows else None

    def _base_table(self, name: str) -> DataFrame | None:
        if self.base is None:
            return None
        schema = BASE_TABLES[name]
        raw = self.spark.read.parquet(f"{self.base}/{name}.parquet")
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _with_base(self, name: str, own: DataFrame) -> DataFrame:
        base = self._base_table(name)
        return own if base is None else base.unionByName(own)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        action_types: DataFrame,
        action_log: DataFrame | None = None,
        metric_names: DataFrame | None = None,
        metric_values: DataFrame | None = None,
    ) -> "ChurnStore":
        """A new store holding copies of the given tables; fails if the folder holds one."""
        store = cls(spark, root)
        store.base = None
        action_types.select(
            F.col("event_type_id").cast("bigint"), F.col("event_type_name").cast("string")
        ).write.mode("errorifexists").parquet(store.path("event_type"))
        if metric_names is None:
            metric_names = spark.createDataFrame([], schemas.METRIC_NAMES)
        metric_names.select(
            F.col("metric_name_id").cast("bigint"), F.col("metric_name").cast("string")
        ).write.mode("errorifexists").parquet(store.path("metric_name"))
        store._write_events(
            action_log if action_log is not None else spark.createDataFrame([], schemas.ACTION_LOG), "errorifexists"
        )
        store._write_metrics(
            metric_values if metric_values is not None else spark.createDataFrame([], schemas.METRIC_VALUES),
            "errorifexists",
        )
        store._record_floors(store.events(), store.metrics())
        return store

    @classmethod
    def on_base(cls, spark: SparkSession, root: str, base: str) -> "ChurnStore":
        """A new store whose tables start as the Parquet tables of ``base``, read in place.

        Nothing is copied: the store's own folders start empty and hold only what later runs
        add. The base tables must not change while the store is in use.
        """
        missing = []
        for name in BASE_TABLES:
            try:
                spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
            except AnalysisException:
                missing.append(name)
        if missing:
            raise ValueError(f"base folder {base} lacks tables: {', '.join(missing)}")
        store = cls(spark, root, base=base)
        if store._exists(store.root):
            raise ValueError(f"a store already exists at {store.root}")
        spark.createDataFrame([(store.base,)], "value string").coalesce(1).write.mode("errorifexists").text(
            store.path("_base")
        )
        store._record_floors(store._base_table("action_log"), store._base_table("metric_values"))
        return store

    def _record_floors(self, events: DataFrame, metrics: DataFrame) -> None:
        """Write the largest type id and number of ``events`` and the largest metric id of ``metrics`` (one scan each)."""
        e, n = events.agg(F.max("event_type_id"), F.count(F.lit(1))).first()
        m = metrics.agg(F.max("metric_name_id")).first()[0]
        rows = [("event_type_id", int(e or 0)), ("metric_name_id", int(m or 0)), ("n_event", n)]
        self.spark.createDataFrame(rows, FLOORS_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            self.path("_floors")
        )

    def id_floor(self, kind: str) -> int:
        """The largest ``event_type_id`` or ``metric_name_id`` used by rows present at creation.

        Rows added later always carry registered ids, so the dictionary's own largest id covers
        them.
        """
        rows = self._read("_floors", FLOORS_SCHEMA).where(F.col("kind") == F.lit(kind)).collect()
        return max([int(r.value) for r in rows] + [0])

    # Reads -------------------------------------------------------------------------

    def event_types(self) -> DataFrame:
        return self._with_base("action_types", self._read("event_type", schemas.ACTION_TYPES))

    def metric_names(self) -> DataFrame:
        return self._with_base("metric_names", self._read("metric_name", schemas.METRIC_NAMES))

    def loads(self) -> DataFrame:
        """One row for each committed delivery file."""
        return self._read("loads", LOADS_SCHEMA)

    def _own_events(self) -> DataFrame:
        """Events added to this store, with their month; delivered ones count once their file is committed."""
        own = self._read("event", EVENT_SCHEMA)
        if not self._exists(self.path("delivered")):
            return own
        delivered = self._read("delivered", DELIVERED_SCHEMA)
        committed = delivered.join(self.loads().select("load", "source_file"), ["load", "source_file"], "left_semi")
        return own.unionByName(committed.select(*EVENT_SCHEMA.names))

    def events(self) -> DataFrame:
        return self._with_base("action_log", self._own_events().drop("event_month"))

    def event_count(self) -> int:
        """Number of stored events. Those of the base never change and were counted when the store was created."""
        initial = self._read("_floors", FLOORS_SCHEMA).where("kind = 'n_event'").first()
        if self.base is None or initial is None:
            return self.events().count()
        return initial["value"] + self._own_events().count()

    def events_in_months(self, months: list[str], lo: str, hi: str) -> DataFrame:
        """Events of the given ``yyyy-MM`` months within ``[lo, hi]``; other own months are pruned."""
        t = F.col("event_time")
        in_range = (t >= F.lit(lo).cast("timestamp_ntz")) & (t <= F.lit(hi).cast("timestamp_ntz"))
        wanted = [F.lit(m) for m in months]
        own = self._own_events().where(F.col("event_month").isin(wanted) & in_range).drop("event_month")
        base = self._base_table("action_log")
        if base is None:
            return own
        return base.where(in_range & _event_month(t).isin(wanted)).unionByName(own)

    def replaced_slices(self) -> DataFrame:
        return self._read("replaced", REPLACED_SCHEMA).distinct()

    def _visible_base_metrics(self, condition=None) -> DataFrame | None:
        base = self._base_table("metric_values")
        if base is None:
            return None
        if condition is not None:
            base = base.where(condition)
        keys = self._read("replaced_key", REPLACED_KEY_SCHEMA)
        return base.join(self.replaced_slices(), REPLACED_SCHEMA.names, "left_anti").join(
            keys, REPLACED_KEY_SCHEMA.names, "left_anti"
        )

    def own_metrics_on_days(self, days: list[str]) -> DataFrame:
        """Own metric rows of the given day partitions only (the filter prunes partitions)."""
        wanted = [F.lit(d).cast("date") for d in days]
        return self._read("metric", METRIC_SCHEMA).where(F.col("metric_date").isin(wanted)).drop("metric_date")

    def metrics_on_days(self, days: list[str]) -> DataFrame:
        """Metric rows measured on the given days; the filters reach partitions and row groups."""
        own = self.own_metrics_on_days(days)
        time = F.col("metric_time")
        first, last = (F.lit(d).cast("timestamp_ntz") for d in (min(days), max(days)))
        base = self._visible_base_metrics((time >= first) & (time < last + F.expr("interval 1 day")))
        return own if base is None else base.unionByName(own)

    def metrics(self) -> DataFrame:
        return self.dated_metrics().drop("metric_date")

    def dated_metrics(self) -> DataFrame:
        """All metric rows with their ``metric_date``; a filter on it prunes the store's own partitions."""
        base = self._visible_base_metrics()
        own = self._read("metric", METRIC_SCHEMA)
        return own if base is None else base.withColumn("metric_date", F.to_date("metric_time")).unionByName(own)

    def named_events(self, keep_unknown: bool = True) -> DataFrame:
        how = "left" if keep_unknown else "inner"
        return self.events().join(self.event_types(), "event_type_id", how).select(
            *schemas.NAMED_EVENT_COLUMNS
        )

    def named_metrics(self, keep_unknown: bool = True) -> DataFrame:
        how = "left" if keep_unknown else "inner"
        return self.metrics().join(self.metric_names(), "metric_name_id", how).select(
            *schemas.NAMED_METRIC_COLUMNS
        )

    def committed_files(self) -> set[str]:
        """Delivery files whose load is committed (a list of file names, not rows)."""
        return {r[0] for r in self.loads().select("source_file").distinct().collect()}

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA)

    # Writes ------------------------------------------------------------------------

    @staticmethod
    def _spread(rows: DataFrame, partition: str) -> DataFrame:
        """Bring the rows of each partition folder together; large partitions are split by size."""
        return rows.hint("rebalance", partition)

    def _write_events(self, rows: DataFrame, mode: str, table: str = "event", marks: Sequence[Column] = ()) -> int:
        """Write events; returns their number, which the writing tasks count."""
        written = Observation()
        (
            self._spread(rows.select(
                *marks,
                "account_id",
                "event_time",
                F.col("event_type_id").cast("bigint"),
                "product_id",
                "additional_data",
                _event_month(F.col("event_time")).alias("event_month"),
            ), "event_month")
            .observe(written, F.count(F.lit(1)).alias("n"))
            .write.mode(mode)
            .partitionBy("event_month")
            .parquet(self.path(table))
        )
        return written.get["n"]

    def _write_metrics(self, rows: DataFrame, mode: str, dynamic: bool = False) -> int:
        """Write metric rows; returns their number, which the writing tasks count."""
        written = Observation()
        writer = (
            self._spread(rows.select(
                "account_id",
                "metric_time",
                F.col("metric_name_id").cast("bigint"),
                F.col("metric_value").cast("double"),
                F.to_date("metric_time").alias("metric_date"),
            ), "metric_date")
            .observe(written, F.count(F.lit(1)).alias("n"))
            .write.mode(mode)
            .partitionBy("metric_date")
        )
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path("metric"))
        return written.get["n"]

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write rows to a fresh staging folder of this store and read them back.

        This fixes the rows (a re-run of the plan cannot change them) and cuts the lineage
        before they are appended.
        """
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def append_event_types(self, rows: DataFrame) -> None:
        rows.select("event_type_id", "event_type_name").write.mode("append").parquet(self.path("event_type"))

    def append_metric_names(self, rows: DataFrame) -> None:
        rows.select("metric_name_id", "metric_name").write.mode("append").parquet(self.path("metric_name"))

    def append_events(self, rows: DataFrame) -> int:
        """Add events; returns their number. As for ``append_metrics``, ``rows`` may be found by reading the stored events."""
        return self._write_events(rows, "append")

    def deliver_events(self, rows: DataFrame) -> str:
        """Write events that ``commit_file`` adds to the log file by file; returns the name of this load."""
        load = uuid.uuid4().hex
        self._write_events(rows, "append", "delivered", [F.lit(load).alias("load"), F.col("source_file")])
        return load

    def append_metrics(self, rows: DataFrame) -> int:
        """Add metric rows; returns their number. ``rows`` may be found by reading the stored metrics: the
        folder is listed when that plan is made, so the job never reads what it adds."""
        return self._write_metrics(rows, "append")

    def append_replaced(self, slices: DataFrame) -> None:
        """Hide the base rows of these (metric id, time) slices from now on."""
        slices.select(
            F.col("metric_name_id").cast("bigint"), F.col("metric_time").cast("timestamp_ntz")
        ).write.mode("append").parquet(self.path("replaced"))

    def overwrite_metric_days(self, rows: DataFrame) -> None:
        """Replace the own day partitions present in ``rows`` with ``rows``; others stay."""
        self._write_metrics(rows, "overwrite", dynamic=True)

    def clear_metric_day(self, day: str) -> None:
        """Empty one own day partition (an overwrite of that partition with no rows)."""
        empty = self.spark.createDataFrame([], schemas.METRIC_VALUES)
        empty.write.mode("overwrite").parquet(f"{self.path('metric')}/metric_date={day}")

    def publish(
        self,
        events: DataFrame | None = None,
        metrics: DataFrame | None = None,
        slices: DataFrame | None = None,
        keys: DataFrame | None = None,
        emptied: Sequence[str] = (),
    ) -> None:
        """Change several tables as one step that a stopped run can't leave half done.

        Everything is written down first, and only then put in place: ``events`` to append, the whole
        content of the own metric days that ``metrics`` holds, base ``slices`` and single ``keys``
        to hide, and ``emptied`` metric days. ``recover`` completes a step that was written down.
        """
        update = uuid.uuid4().hex
        days = self.spark.createDataFrame([(day,) for day in emptied], "day string") if emptied else None
        parts = {"events": events, "metrics": metrics, "slices": slices, "keys": keys, "emptied": days}
        for part, rows in parts.items():
            if rows is not None:
                rows.write.parquet(f"{self.path('_updates')}/{update}/{part}")
        self._mark(update, "recorded")
        self._put_in_place(update, resumed=False)

    def recover(self) -> int:
        """Complete what runs stopped midway had written down; returns the number of such steps."""
        marks = self._read("updates", UPDATES_SCHEMA).collect()
        made = {m["update"] for m in marks if m["state"] == "made"}
        left = [m["update"] for m in marks if m["state"] == "recorded" and m["update"] not in made]
        for update in left:
            self._put_in_place(update, resumed=True)
        return len(left)

    def _mark(self, update: str, state: str) -> None:
        self.spark.createDataFrame([(update, state)], UPDATES_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path("updates")
        )

    def _put_in_place(self, update: str, resumed: bool) -> None:
        """Every part can be put in place again without harm; events that arrived before are left out."""
        folder = f"{self.path('_updates')}/{update}"
        parts = {
            part: self.spark.read.parquet(f"{folder}/{part}")
            for part in ("events", "keys", "slices", "metrics", "emptied")
            if self._exists(f"{folder}/{part}")
        }
        if "events" in parts:
            events = parts["events"]
            if resumed:
                events = self.stage(events.join(self.events(), ["account_id", "event_time", "event_type_id"], "left_anti"))
            self.append_events(events)
        if "keys" in parts:
            parts["keys"].select(*REPLACED_KEY_SCHEMA.names).write.mode("append").parquet(self.path("replaced_key"))
        if "slices" in parts:
            self.append_replaced(parts["slices"])
        if "metrics" in parts:
            self.overwrite_metric_days(parts["metrics"])
        for row in parts["emptied"].collect() if "emptied" in parts else ():
            self.clear_metric_day(row["day"])
        self._mark(update, "made")

    def append_quarantine(self, rows: DataFrame) -> None:
        """Keep rows that cannot be loaded, with their reason, apart from the event log."""
        rows.write.mode("append").parquet(self.path("quarantine"))

    def commit_file(self, source_file: str, n_rows: int, n_invalid: int, n_added: int, load: str | None = None) -> None:
        """Record a file as loaded; its events in ``load`` belong to the log from now on."""
        values = zip(LOADS_SCHEMA.fields, (source_file, int(n_rows), int(n_invalid), int(n_added), load))
        row = self.spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in values])
        row.write.mode("append").parquet(self.path("loads"))
