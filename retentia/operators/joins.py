"""Joins whose small side narrows the large one before it is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits by which keys are recognised: 32 MB at most, however many keys there are.
KEY_BITS = 1 << 28


def ids_for_name(dictionary: DataFrame, id_col: str, name_col: str, name: str) -> list[int]:
    """Ids registered under one exact name; an empty list when the name is unknown.

    Returned to the driver so that the id filter reaches the Parquet scan of the fact table.
    """
    rows = dictionary.where(F.col(name_col) == F.lit(name)).select(id_col).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def possible_matches(stored: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``stored`` whose keys may occur in ``wanted``, found without shuffling ``stored``.

    Each wanted key sets one of ``KEY_BITS`` bits by its hash. A stored row whose bit isn't set has no match and
    is dropped where it is read; a few rows without a match stay, so a join on the keys must follow.
    """
    place = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(KEY_BITS)) + 1
    types = stored.schema
    bits = (
        wanted.select(place(*[F.col(k).cast(types[k].dataType) for k in keys]).alias("_bit"))
        .groupBy(F.bitmap_bucket_number("_bit").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits"))
    )
    here = place(*keys)
    at = F.bitmap_bit_position(here)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (at % 8).cast("int"))) != 0
    return stored.join(F.broadcast(bits), (F.bitmap_bucket_number(here) == F.col("_bucket")) & is_set, "left_semi")
