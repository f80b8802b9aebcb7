"""Baseline profiles and binned counts: the shared inputs of every signal.

A *profile* reduces a baseline to one row per baseline group and column:
the row count, the number of missing values, the finite minimum ``lo`` and
maximum ``hi`` of the rest, and ten equal-width bin counts over
``[lo, hi]``.  *Binned counts* reduce a production table the same way, per
production group and column, with two extra bins for values below ``lo``
and above ``hi``.

Both tables are long - one row per group and column - so any number of
columns is counted by the same small aggregation: values are binned in a
projection, each becomes a ``(feature, bin, missing)`` entry inside the scan
stage, and only a few dozen partial counts per group and task cross the
shuffle.  Bin counts add up, so counts of days can be summed into weeks,
windows or scheduled runs without touching the rows again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.values import is_missing

BINS = 10
"""Equal-width bins between the baseline's minimum and maximum."""

SALTS = 32
"""Parts into which the rows of a group are dealt before a join by group."""

PROFILE_COLUMNS = ("feature", "n_rows", "n_missing", "lo", "hi", "bin_counts")


def bin_index(x: Column, lo: Column, hi: Column, bins: int = BINS) -> Column:
    """Bin of a non-missing value: -1 below ``lo``, ``bins`` above ``hi``, 0 when
    ``lo = hi``, else ``least(bins - 1, floor((x - lo) * bins / (hi - lo)))``.

    ``width_bucket`` is not used: it sends ``x = hi`` to the overflow bin and
    returns NULL when ``lo = hi``."""
    scaled = F.floor(F.try_divide((x - lo) * F.lit(bins), hi - lo))
    # ``least`` skips NULLs, so a missing value or bound must be caught first.
    return (
        F.when(x.isNull() | lo.isNull() | hi.isNull(), F.lit(None).cast("bigint"))
        .when(x < lo, F.lit(-1))
        .when(x > hi, F.lit(bins))
        .when(lo == hi, F.lit(0))
        .otherwise(F.least(F.lit(bins - 1), scaled))
    )


def _value(name: str) -> Column:
    x = F.col(name).cast("double")
    return F.when(~is_missing(x), x)


def attach(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Give every row the columns of its group in ``table``.

    Without keys ``table`` is a global aggregate - exactly one row of a few
    numbers - so it is fetched once and attached as literals: the row stage
    keeps whole-stage code generation (a cross join would lose it) and the
    optimizer folds the constants.  With keys the rows of each group are dealt
    to ``SALTS`` parts and the group's row of ``table`` is repeated for each,
    so that no task gets all rows of a large group, neither in the join nor in
    a later count by the same keys."""
    if not keys:
        row = table.first()
        return rows.withColumns(
            {f.name: F.lit(None if row is None else row[f.name]).cast(f.dataType) for f in table.schema.fields}
        )
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int")
    parts = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("_part", part).join(parts, [*keys, "_part"], how).drop("_part")


def _counts_by_bin(rows: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Rows with ``c__lo``/``c__hi`` bounds to counts per group, column, bin
    and missing flag.  Values are binned in a plain projection first, then
    unpivoted into small entries, so the aggregation keeps generated code."""
    binned = rows.select(
        *keys,
        *[bin_index(_value(c), F.col(f"{c}__lo"), F.col(f"{c}__hi")).alias(f"{c}__bin") for c in columns],
        *[is_missing(F.col(c).cast("double")).alias(f"{c}__miss") for c in columns],
    )
    entries = [
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__bin").alias("bin"), F.col(f"{c}__miss").alias("miss"))
        for c in columns
    ]
    long = binned.select(*keys, F.inline(F.array(*entries)))
    return long.groupBy(*keys, "feature", "bin", "miss").agg(F.count(F.lit(1)).alias("n"))


def _fold(counts: DataFrame, keys: Sequence[str], first_bin: int, last_bin: int) -> DataFrame:
    """Per group and column: rows, missing values, non-missing values and the
    array of bin counts from ``first_bin`` to ``last_bin``."""
    folded = counts.groupBy(*keys, "feature").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("miss"), F.col("n")).otherwise(0)).alias("n_missing"),
        # At most BINS + 2 entries per group and column; a value without
        # baseline bounds has no bin and only counts as non-missing.
        F.map_from_entries(
            F.collect_list(F.when(~F.col("miss") & F.col("bin").isNotNull(), F.struct("bin", "n")))
        ).alias("_m"),
    )
    counts_expr = F.expr(f"transform(sequence({first_bin}, {last_bin}), k -> coalesce(_m[k], 0L))")
    return folded.select(
        *keys,
        "feature",
        "n_rows",
        "n_missing",
        (F.col("n_rows") - F.col("n_missing")).alias("n"),
        counts_expr.alias("counts"),
    )


def profile(baseline: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Long profile: per baseline group and column, ``feature, n_rows,
    n_missing, lo, hi, bin_counts`` (:data:`BINS` counts).

    Two passes: the first finds the bounds and writes them, the second bins
    every value and counts rows, missing values and bins."""
    keys = list(keys)
    bounds = baseline.groupBy(*keys).agg(
        *[F.min(_value(c)).alias(f"{c}__lo") for c in columns],
        *[F.max(_value(c)).alias(f"{c}__hi") for c in columns],
    )
    bounds = materialize(bounds)
    rows = attach(baseline.select(*keys, *columns), bounds, keys)
    folded = _fold(_counts_by_bin(rows, columns, keys), keys, 0, BINS - 1)
    entries = [
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__lo").alias("lo"), F.col(f"{c}__hi").alias("hi"))
        for c in columns
    ]
    limits = bounds.select(*keys, F.inline(F.array(*entries)))
    # An empty history has no counts, but still a row for each column.
    return _zeros(folded.join(limits, [*keys, "feature"], "right"), BINS).select(
        *keys, "feature", "n_rows", "n_missing", "lo", "hi", F.col("counts").alias("bin_counts")
    )


def _zeros(counts: DataFrame, bins: int) -> DataFrame:
    """Zero for the counts of columns without rows."""
    filled = {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("n_rows", "n_missing", "n")}
    return counts.withColumns(filled | {"counts": F.coalesce("counts", F.array_repeat(F.lit(0).cast("bigint"), bins))})


def for_every(columns: Sequence[str], counts: DataFrame) -> DataFrame:
    """``counts`` with a row for each of ``columns``, also without any data."""
    listed = counts.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return listed.join(counts, ["feature"], "left")


def bounds_of(profile: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """The ``c__lo``/``c__hi`` columns of a long profile, one row per group."""
    aggs = []
    for c in columns:
        is_c = F.col("feature") == c
        aggs += [F.max(F.when(is_c, F.col("lo"))).alias(f"{c}__lo"), F.max(F.when(is_c, F.col("hi"))).alias(f"{c}__hi")]
    return profile.groupBy(*keys).agg(*aggs)


def binned_counts(
    production: DataFrame,
    columns: Sequence[str],
    profile: DataFrame,
    keys: Sequence[str] = (),
    bound_keys: Sequence[str] = (),
) -> DataFrame:
    """Long counts of production rows per group ``keys`` and column:
    ``feature, n_rows, n_missing, n`` (non-missing values) and ``counts``
    (``BINS + 2`` counts for bins -1 to ``BINS``), binned against the
    profile's group ``bound_keys`` (a subset of ``keys``)."""
    keys, bound_keys = list(keys), list(bound_keys)
    limits = bounds_of(profile, columns, bound_keys)
    rows = attach(production.select(*keys, *columns), limits, bound_keys, "left")
    folded = _fold(_counts_by_bin(rows, columns, keys), keys, -1, BINS)
    return folded if keys else _zeros(for_every(columns, folded), BINS + 2)


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add long binned counts up to coarser groups ``keys`` (days into runs
    or windows)."""
    summed = F.expr(f"array({', '.join(f'sum(counts[{k}])' for k in range(BINS + 2))})")
    return counts.groupBy(*keys, "feature").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing").alias("n_missing"),
        F.sum("n").alias("n"),
        summed.alias("counts"),
    )


def materialize(df: DataFrame, rebalance: bool = True) -> DataFrame:
    """Compute a table once and cut its lineage: it is written as a
    table in the shared folder (one job) and read back, so every branch
    that uses it reads the result instead of recomputing it, and a lost
    executor never recomputes it either.  A large table that was just
    grouped is even already and need not be shuffled again to ``rebalance`` it."""
    from loadwatch.session import work_path

    spark = df.sparkSession
    path = work_path(spark, "tables", uuid.uuid4().hex)
    (df.hint("rebalance") if rebalance else df).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
