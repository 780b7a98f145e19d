"""Redrawing groups of values with replacement, for groups of any size.

A group is cut into blocks of its sorted rows. How many of a redraw's values fall in each
block follows a multinomial distribution, which every block draws alike from the group's
seed; the values themselves are then drawn within the block. Together that is the same
as drawing from the whole group, and no task ever holds one.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.operators.buckets import ranked_positions

BLOCK_ROWS = 50_000


def redrawn_sums(df: DataFrame, group: str, value: str, key: str, redraws: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(<group>, redraw, n, total)``: the sum of as many values as the group has, drawn from it with replacement.

    The result depends on the rows alone, not on their order or partitions. A null group is one of
    its own; values must not be null.
    """
    def draw(block: pd.DataFrame) -> pd.DataFrame:
        name, n, number = block["name"].iloc[0], int(block["n"].iloc[0]), int(block["block"].iloc[0])
        start = [seed, 0 if name is None else 1, zlib.crc32((name or "").encode())]
        values = block.sort_values("position")["value"].to_numpy()
        sizes = np.diff(np.append(np.arange(0, n, block_rows), n))
        shares, own = np.random.default_rng([*start, 0]), np.random.default_rng([*start, 1, number])
        totals = []
        for _ in range(redraws):
            count = shares.multinomial(n, sizes / n)[number] if len(sizes) > 1 else n
            totals.append(values[own.integers(0, len(values), count)].sum())
        return pd.DataFrame({"name": name, "redraw": np.arange(redraws), "n": n, "total": totals})

    ranked = ranked_positions(df.select(group, value, key), group, value, key)
    blocks = ranked.select(F.col(group).cast("string").alias("name"), F.col("group_rows").alias("n"), "position",
                           F.floor((F.col("position") - 1) / block_rows).alias("block"), F.col(value).cast("double").alias("value"))
    drawn = blocks.groupBy("name", "block").applyInPandas(draw, "name string, redraw int, n long, total double")
    return drawn.groupBy(F.col("name").alias(group), "redraw").agg(F.first("n").alias("n"), F.sum("total").alias("total"))
