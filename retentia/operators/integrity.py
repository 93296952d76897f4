"""Key, null and dictionary checks of the stored tables.

Parquet tables enforce no keys, so the constraints of the stored tables are checked as
counts instead. Each fact table is scanned once: it is left-joined to its (size-checked)
dictionary and every rule is one aggregate of the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ("table_name", "rule", "n_violation")


def _any_null(cols):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _all_filled(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _duplicates(cols) -> F.Column:
    """Rows with a fully non-null key minus the distinct such keys."""
    return F.count_if(_all_filled(cols)) - F.count_distinct(*[F.col(c) for c in cols])


def _rows(table: str, agg: DataFrame, rules: list[str]) -> DataFrame:
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(r).alias("rule"),
                        F.col(r).cast("bigint").alias("n_violation"),
                    )
                    for r in rules
                ]
            )
        )
    )


def fact_table_violations(
    table: str, facts: DataFrame, key: list[str], required: list[str], id_col: str, dictionary: DataFrame
) -> DataFrame:
    known = dictionary.select(F.col(id_col).alias("_id")).distinct().withColumn("_known", F.lit(True))
    joined = facts.join(known, facts[id_col] == known["_id"], "left")
    agg = joined.agg(
        _duplicates(key).alias("duplicate_key"),
        F.count_if(_any_null(required)).alias("null_required"),
        F.count_if(F.col(id_col).isNotNull() & F.col("_known").isNull()).alias("unknown_id"),
    )
    return _rows(table, agg, ["duplicate_key", "null_required", "unknown_id"])


def dictionary_violations(table: str, dictionary: DataFrame, id_col: str, name_col: str) -> DataFrame:
    agg = dictionary.agg(
        _duplicates([id_col]).alias("duplicate_id"),
        _duplicates([name_col]).alias("duplicate_name"),
        F.count_if(_any_null([id_col, name_col])).alias("null_required"),
    )
    return _rows(table, agg, ["duplicate_id", "duplicate_name", "null_required"])


def integrity_check(
    action_log: DataFrame, action_types: DataFrame, metric_values: DataFrame, metric_names: DataFrame
) -> DataFrame:
    """Violation counts per (table, rule), every rule present even at 0."""
    event_key = ["account_id", "event_time", "event_type_id"]
    metric_key = ["account_id", "metric_time", "metric_name_id"]
    parts = [
        fact_table_violations("action_log", action_log, event_key, event_key, "event_type_id", action_types),
        fact_table_violations(
            "metric_values", metric_values, metric_key, metric_key + ["metric_value"], "metric_name_id", metric_names
        ),
        dictionary_violations("action_types", action_types, "event_type_id", "event_type_name"),
        dictionary_violations("metric_names", metric_names, "metric_name_id", "metric_name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
