"""Cleaning, validation, deduplication and type registration of delivered event rows.

Delivered rows are text: ``source_file, line_no, account_id, event_time, event_type,
product_id, additional_data``. Arrival order is ``source_file`` then ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, is_filled
from ..functions.times import parse_iso_local
from ..schemas import REQUIRED_ACTION_COLUMNS

TYPED_COLUMNS = (
    "source_file",
    "line_no",
    "account_id",
    "event_time",
    "event_type_name",
    "product_id",
    "additional_data",
)


def require_columns(df: DataFrame, required=REQUIRED_ACTION_COLUMNS) -> None:
    """Fail, naming them, when required columns are missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def _optional(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def with_validity(raw: DataFrame, extra_formats=()) -> DataFrame:
    """Raw rows with the parsed time and the reason a row cannot be loaded (null if valid).

    Times are ISO local times; ``extra_formats`` (see ``parse_iso_local``) accepts more.
    """
    require_columns(raw)
    parsed = parse_iso_local(F.col("event_time").cast("string"), tuple(extra_formats))
    reason = (
        F.when(~is_filled(F.col("account_id")), F.lit("missing_account"))
        .when(~is_filled(F.col("event_type")), F.lit("missing_type"))
        .when(parsed.isNull(), F.lit("bad_time"))
    )
    return raw.select(
        _optional(raw, "source_file").alias("source_file"),
        _optional(raw, "line_no").cast("bigint").alias("line_no"),
        F.col("account_id").cast("string").alias("account_id"),
        F.col("event_time").cast("string").alias("raw_event_time"),
        F.col("event_type").cast("string").alias("event_type"),
        _optional(raw, "product_id").alias("product_id"),
        _optional(raw, "additional_data").alias("additional_data"),
        parsed.alias("parsed_time"),
        reason.alias("reason"),
    )


def normalize_actions(raw: DataFrame, extra_formats=()) -> DataFrame:
    """Typed event rows of the valid delivered rows; repeats are kept.

    Ids and type names stay verbatim. ``product_id`` is null when empty or ``nan`` and
    ``additional_data`` when empty.
    """
    return valid_actions(with_validity(raw, extra_formats))


def valid_actions(checked: DataFrame) -> DataFrame:
    """Typed event rows among rows that ``with_validity`` has checked."""
    return checked.where(F.col("reason").isNull()).select(
        "source_file",
        "line_no",
        "account_id",
        F.col("parsed_time").alias("event_time"),
        F.col("event_type").alias("event_type_name"),
        blank_to_null(F.col("product_id"), "nan").alias("product_id"),
        blank_to_null(F.col("additional_data")).alias("additional_data"),
    )


def quarantine_invalid_actions(raw: DataFrame, extra_formats=()) -> DataFrame:
    """Delivered rows that cannot be loaded, with the first failed check as ``reason``."""
    return invalid_actions(with_validity(raw, extra_formats))


def invalid_actions(checked: DataFrame) -> DataFrame:
    """Quarantine rows among rows that ``with_validity`` has checked."""
    return checked.where(F.col("reason").isNotNull()).select(
        "source_file",
        "line_no",
        "reason",
        "account_id",
        F.col("raw_event_time").alias("event_time"),
        "event_type",
    )


def dedupe_actions(typed: DataFrame) -> DataFrame:
    """One row per (account, time, type name); the first arrival keeps its payload.

    Arrival order is file name, then line; rows that name no file or line come after the others.

    ``min`` over a struct led by the arrival order is a declarative aggregate, so copies of a
    hot key are collapsed by partial aggregation before the shuffle.
    """
    first = F.min(
        F.struct(
            F.isnull("source_file").alias("_no_file"),
            "source_file",
            F.isnull("line_no").alias("_no_line"),
            "line_no",
            "product_id",
            "additional_data",
        )
    ).alias("_first")
    return (
        typed.groupBy("account_id", "event_time", "event_type_name")
        .agg(first)
        .select(
            "account_id",
            "event_time",
            "event_type_name",
            F.col("_first.product_id").alias("product_id"),
            F.col("_first.additional_data").alias("additional_data"),
            F.col("_first.source_file").alias("source_file"),
            F.col("_first.line_no").alias("line_no"),
        )
    )


def new_names(candidates: DataFrame, name_col: str, dictionary: DataFrame, dict_name_col: str) -> DataFrame:
    """Distinct non-empty candidate names absent from the dictionary (exact comparison)."""
    names = candidates.select(F.col(name_col).alias("_name")).where(is_filled(F.col("_name"))).distinct()
    stored = dictionary.select(F.col(dict_name_col).alias("_name"))
    return names.join(stored, "_name", "left_anti")


def register_names(
    dictionary: DataFrame,
    id_col: str,
    name_col: str,
    added: DataFrame,
    order=None,
) -> DataFrame:
    """The dictionary after registering ``added`` names (column ``_name``), with ``is_new``.

    New ids follow the largest stored id (one number read on the driver), in ``order``
    (default: binary name order). The new-name set is dictionary-sized, so numbering it with
    an unpartitioned window is fine.
    """
    top = dictionary.agg(F.max(id_col)).first()[0] or 0
    order = order if order is not None else [F.col("_name")]
    w = Window.orderBy(*order)
    fresh = added.select(
        (F.lit(int(top)) + F.row_number().over(w)).cast("bigint").alias(id_col),
        F.col("_name").alias(name_col),
        F.lit(True).alias("is_new"),
    )
    kept = dictionary.select(
        F.col(id_col).cast("bigint").alias(id_col), name_col, F.lit(False).alias("is_new")
    )
    return kept.unionByName(fresh)


def register_action_types(raw: DataFrame, action_types: DataFrame) -> DataFrame:
    """Event type dictionary after registering every new non-empty raw type name.

    Names seen only on otherwise invalid rows are registered too.
    """
    require_columns(raw)
    added = new_names(raw, "event_type", action_types, "event_type_name")
    return register_names(action_types, "event_type_id", "event_type_name", added)
