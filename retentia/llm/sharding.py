"""Sharding by rendezvous hashing: records keep their shard when shards are added.

Every shard draws a number for every key, and the key goes to the shard with the best draw. A
new shard only takes the keys whose draw it wins; no key moves between the older ones. Weights
scale the draws, so a shard of weight 2 gets twice the records of one of weight 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.llm.staging import running_total, stage


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number (from 0) of a key; depends on the key and the weights alone.

    A null key is a key like any other, so all rows without one share a shard. A shard of
    weight 0 gets nothing.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one of them must be above zero")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
            # An exponential waiting time with rate weight: the shortest wins.
            draws.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard")))
    return F.least(*draws)["shard"] if len(draws) > 1 else draws[0]["shard"]


def shard_records(records: DataFrame, key: str, text: str, weights: Sequence[float] = (1.0,) * 8) -> DataFrame:
    """Place every record on a shard and number the records of each shard without gaps.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``,
    ``slot`` (from 0 in each shard) and ``grown_shard``, the shard if one more of weight 1 is
    added. Other columns are left out, so their names can't clash. A null text counts as empty.
    Repeated rows each get a slot of their own. An empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    placed = stage(
        records.select(
            F.col(key),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            rendezvous_shard(F.col(key), weights).alias("shard"),
            rendezvous_shard(F.col(key), [*weights, 1.0]).alias("grown_shard"),
            F.xxhash64(F.col(key)).alias("_at"),
            F.lit(1).cast("long").alias("_one"),
        ),
        "shards",
    )
    numbered = running_total(placed, ["shard", "_at", key, "text_crc32", "size"], "_one", "shard-slots")
    # One row for each shard.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard").agg(F.count("*").alias("_n"))
    starts = counts.select("shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return numbered.join(F.broadcast(starts), "shard").select(
        key, "size", "text_crc32", "shard", (F.col("before") - F.col("_start")).alias("slot"), "grown_shard"
    )
