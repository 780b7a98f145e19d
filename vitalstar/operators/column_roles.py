"""What columns are for, told from their values: which identify a row and which can be joined.

The search for keys is exact and checks few column sets. Where one fails, some pairs of
rows that it can't tell apart are fetched. All columns in which such a pair agrees fail
together with every smaller choice of them, so most sets are ruled out unseen.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstar.functions.text import null_scan_tokens, strip_ws
from vitalstar.operators.reshape import union_all
from vitalstar.session import run_jobs

#: Pairs of equal rows fetched for each failed set. More rule out more sets at once; one is enough to be exact.
PAIRS_PER_CHECK = 200
CHECKS_AT_ONCE = 4


def text_columns(df: DataFrame) -> list[str]:
    return sorted(f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType))


def smallest_keys(raw: DataFrame, folder: str, max_columns: int = 3) -> list[tuple[str, ...]]:
    """All smallest sets of text columns in which no two distinct rows are equal, of at most ``max_columns``.

    Cells are compared without white space at their ends; scan tokens and blank cells are
    null, and nulls are equal. A table of one row or none has every column as a key. The cleaned rows are written to ``folder``,
    which must be new.
    """
    names = text_columns(raw)
    cells = [f"c{k}" for k in range(len(names))]
    stripped = [strip_ws(null_scan_tokens(F.col(f"`{n}`"))) for n in names]
    # Told apart by a hash of their cells as they are, repeated rows count once without a shuffle of whole rows.
    # A hash skips nulls, so it also takes where they are.
    whole_row = F.xxhash64(*[F.col(f"`{n}`") for n in names], *[F.isnull(F.col(f"`{n}`")) for n in names])
    raw.select(*[F.when(c != "", c).alias(a) for c, a in zip(stripped, cells, strict=True)], whole_row.alias("row")).write.parquet(folder)
    rows = raw.sparkSession.read.parquet(folder)

    def agreements(columns: tuple[int, ...]) -> set[frozenset[int]]:
        """For some pairs of rows that are equal in ``columns``, all columns in which they are; none if it is a key."""
        own = [F.col(cells[k]) for k in columns]
        # Rows are grouped by a short hash first, and by the cells themselves only if every pair that it finds differs in them.
        for grouping in ([F.xxhash64(*own, *[F.isnull(c) for c in own])], own):
            same = (rows.groupBy(*grouping).agg(F.min("row").alias("a"), F.max("row").alias("b"))
                    .where("a <> b").select("a", "b").limit(PAIRS_PER_CHECK).collect())
            if not same:
                return set()
            wanted = {h for pair in same for h in pair}
            whole = {r["row"]: r for r in rows.where(F.col("row").isin(*wanted)).dropDuplicates(["row"]).collect()}
            alike = {frozenset(k for k, c in enumerate(cells) if whole[a][c] == whole[b][c]) for a, b in same}
            if found := {f for f in alike if f.issuperset(columns)}:
                return found
        return set()

    failed: set[frozenset[int]] = set()
    for size in range(1, max_columns + 1):
        keys, untold = [], [s for s in combinations(range(len(names)), size) if not any(f.issuperset(s) for f in failed)]
        while untold:
            found = run_jobs({s: (lambda s=s: agreements(s)) for s in untold[:CHECKS_AT_ONCE]}, CHECKS_AT_ONCE)
            keys += [s for s, agreeing in found.items() if not agreeing]
            new = set().union(*found.values())
            failed |= new
            untold = [s for s in untold[CHECKS_AT_ONCE:] if not any(f.issuperset(s) for f in new)]
        if keys:
            return sorted(tuple(names[k] for k in s) for s in keys)
    return []


def joinable_columns(tables: dict[str, DataFrame], min_share: float = 0.8) -> DataFrame:
    """Pairs of text columns of two tables where at least ``min_share`` of the first one's values occur in the second.

    Values are compared in upper case, without white space at their ends and leading zeros.
    Each distinct value is reduced to the list of columns that have it, and equal lists are counted
    once, so only those few lists are turned into pairs.
    """
    places = [(t, c) for t, df in tables.items() for c in text_columns(df)]
    number = {place: k for k, place in enumerate(places)}

    def values(table: str, df: DataFrame) -> DataFrame:
        cleaned = [(number[table, c], F.ltrim(F.upper(strip_ws(null_scan_tokens(F.col(f"`{c}`")))), F.lit("0"))) for c in text_columns(df)]
        cells = F.array(*[F.struct(F.lit(k).alias("place"), v.alias("value")) for k, v in cleaned])
        return df.select(F.inline(cells)).where("value != ''").distinct()

    lists = (union_all([values(t, df) for t, df in tables.items()]).groupBy("value").agg(F.array_sort(F.collect_list("place")).alias("places"))
             .groupBy("places").agg(F.count("*").alias("n")))
    both = (lists.select("places", "n", F.explode("places").alias("a")).select("a", "n", F.explode("places").alias("b"))
            .groupBy("a", "b").agg(F.sum("n").alias("shared_values")))
    # A column shares all its values with itself.
    named = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in places])
    return (both.withColumn("distinct_values", F.expr("max(if(a = b, shared_values, null)) over (partition by a)"))
            .withColumn("share", F.col("shared_values") / F.col("distinct_values")).where(F.col("share") >= min_share)
            .withColumns({"from": named[F.col("a")], "to": named[F.col("b")]}).where("from.table != to.table")
            .select(F.col("from.table").alias("from_table"), F.col("from.column").alias("from_column"), F.col("to.table").alias("to_table"),
                    F.col("to.column").alias("to_column"), "distinct_values", "shared_values", "share"))
