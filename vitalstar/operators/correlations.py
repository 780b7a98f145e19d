"""Correlations of all pairs of measures from one aggregation of mergeable sums.

Joining the facts with themselves would make a row for each pair of measures and facility.
Instead each task turns its facilities into a matrix with a column for each measure,
whose products give the sums of all pairs at once; these are then added up. Values are
centred and scaled by measure first, so that a large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstar.functions.text import round_half_up

#: Facilities in one matrix.
ROWS = 2048

_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_EXTREMES = ("low_x", "high_x", "low_y", "high_y")
_SCHEMA = "i int, j int, " + ", ".join(f"{c} double" for c in (*_SUMS, *_EXTREMES))


def _pair_sums(centres: np.ndarray, scales: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sums over the facilities that report both measures of a pair, for each pair ``i < j``."""
    m = len(centres)
    sums = np.zeros((4, m, m))  # facilities, and sums of x, x * x and x * y, where x is the row's measure
    low, high = np.full((m, m), np.inf), np.full((m, m), -np.inf)
    for batch in batches:
        lists = batch.column(0)
        for begin in range(0, len(lists), ROWS):
            part = lists.slice(begin, ROWS)
            facts = part.flatten()
            row = np.repeat(np.arange(len(part)), pc.list_value_length(part).to_numpy(zero_copy_only=False))
            column = facts.field("measure").to_numpy(zero_copy_only=False)
            there, x = np.zeros((len(part), m)), np.zeros((len(part), m))
            there[row, column] = 1
            x[row, column] = (facts.field("value").to_numpy(zero_copy_only=False) - centres[column]) / scales[column]
            sums += [there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x]
            for k in range(m):  # whether a measure varies among the facilities of a pair is told by exact comparison
                own = np.flatnonzero(there[:, k])
                if len(own):
                    seen, values = there[own] > 0, x[own, k][:, None]
                    low[k] = np.minimum(low[k], np.where(seen, values, np.inf).min(axis=0))
                    high[k] = np.maximum(high[k], np.where(seen, values, -np.inf).max(axis=0))
    i, j = np.nonzero(np.triu(sums[0], 1))
    n, x, xx, xy = sums
    columns = [n[i, j], x[i, j], x[j, i], xx[i, j], xx[j, i], xy[i, j], low[i, j], high[i, j], low[j, i], high[j, i]]
    yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *map(pa.array, columns)], ["i", "j", *_SUMS, *_EXTREMES])


def measure_correlations(facts: DataFrame) -> DataFrame:
    """``(measure_a, measure_b, facilities, correlation)`` for all pairs of measures that two facilities or more report.

    Facts without a facility, measure or value don't count. ``correlation`` is Pearson's over the
    facilities that report both, to 6 places; null if a measure has one value at all of them. Of several
    values of a facility for one measure, the greatest counts.
    """
    facts = facts.where("facility_id is not null and measure_id is not null and value is not null").select("facility_id", "measure_id", "value")
    known = facts.groupBy("measure_id").agg(F.mean("value").alias("centre"), F.stddev_pop("value").alias("scale")).collect()
    known.sort(key=lambda r: r.measure_id)  # as many as the catalog has
    spark = facts.sparkSession
    names = spark.createDataFrame([(k, r.measure_id) for k, r in enumerate(known)], "measure int, measure_id string")
    lists = (facts.join(F.broadcast(names), "measure_id").groupBy("facility_id")
             .agg(F.array_sort(F.collect_list(F.struct("measure", "value"))).alias("facts")).select("facts"))
    centres, scales = np.array([r.centre for r in known], float), np.array([r.scale or 1.0 for r in known], float)
    parts = lists.mapInArrow(partial(_pair_sums, centres, scales), _SCHEMA)
    total = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in _SUMS], *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in _EXTREMES])
    n = F.col("n")
    both = n * F.col("xy") - F.col("x") * F.col("y")
    own = (n * F.col("xx") - F.col("x") * F.col("x")) * (n * F.col("yy") - F.col("y") * F.col("y"))
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(both, F.sqrt(own))))
    varies = (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    a, b = (names.select(F.col("measure").alias(k), F.col("measure_id").alias(f"measure_{name}")) for k, name in (("i", "a"), ("j", "b")))
    return (total.where("n > 1").join(F.broadcast(a), "i").join(F.broadcast(b), "j")
            .select("measure_a", "measure_b", n.cast("long").alias("facilities"), F.when(varies, round_half_up(correlation, 6)).alias("correlation")))
