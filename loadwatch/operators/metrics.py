"""Drift and data-quality metrics, computed from profiles and binned counts.

* Jensen-Shannon distance (Lin 1991; Endres and Schindelin 2003) between the
  bin shares of baseline ``p`` and production ``q``, with ``m = (p + q) / 2``:
  ``sqrt(1/2 sum p log2(p/m) + 1/2 sum q log2(q/m))``; zero shares add
  nothing, so the distance lies between 0 and 1.
* Pearson's (1900) chi-squared homogeneity test on the 2 x k table of
  category counts, without continuity correction, reported as its p-value.
* Null-value rate and out-of-bounds rate of production rows.

All work happens on the small count tables; the only data-sized work is the
counting in :mod:`loadwatch.operators.profile`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.values import is_missing
from loadwatch.operators.profile import BINS, for_every
from loadwatch.operators.report import with_status

JS_METRIC = "jensen_shannon_distance"
CHI2_METRIC = "pearsons_chi_squared_test"
NULL_RATE_METRIC = "null_value_rate"
OOB_METRIC = "out_of_bounds_rate"


def _xlog(a: str, b: str) -> str:
    """SQL for ``a * log2(2a / (a + b))`` when the share ``a > 0``, else 0."""
    return f"IF({a} > 0, {a} * log2(2 * {a} / ({a} + {b})), 0D)"


def js_distance(base_bins: str, n_base: str, prod_counts: str, n_prod: str, bins: int = BINS) -> Column:
    """Jensen-Shannon distance of a profile's ``bins`` counts (bins 0 to
    ``bins - 1``) against production counts over bins -1 to ``bins``; NULL
    when either side has no value.  Arguments are column names; the sum over
    bins is one SQL ``aggregate`` expression."""
    p = f"IF(i BETWEEN 1 AND {bins}, get({base_bins}, i - 1) / {n_base}, 0D)"
    q = f"get({prod_counts}, i) / {n_prod}"
    total = (
        f"aggregate(sequence(0, {bins + 1}), 0D, "
        f"(acc, i) -> acc + {_xlog(p, q)} + {_xlog(q, p)})"
    )
    return F.expr(
        f"CASE WHEN {n_base} > 0 AND {n_prod} > 0 THEN sqrt(greatest({total} * 0.5, 0D)) END"
    )


def drift_rows(
    counts: DataFrame,
    profile: DataFrame,
    keys: Sequence[str] = (),
    bound_keys: Sequence[str] = (),
    names: dict[str, str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Jensen-Shannon rows ``keys..., feature, value, n_baseline, n_production``.

    ``counts`` comes from :func:`~loadwatch.operators.profile.binned_counts`
    grouped by ``keys``; ``profile`` is grouped by ``bound_keys``.  With
    ``how="full"`` baseline groups without production also get rows.
    ``names`` renames features in the output."""
    prof = profile.select(
        *bound_keys, "feature", (F.col("n_rows") - F.col("n_missing")).alias("_nb"), F.col("bin_counts").alias("_base")
    )
    on = [*bound_keys, "feature"]
    joined = counts.join(F.broadcast(prof) if not bound_keys else prof, on, how if bound_keys else "left")
    joined = joined.select(
        *keys,
        "feature",
        F.coalesce(F.col("_nb"), F.lit(0)).cast("bigint").alias("n_baseline"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_production"),
        "_base",
        "counts",
    )
    feature = F.col("feature")
    for old, new in (names or {}).items():
        feature = F.when(F.col("feature") == old, F.lit(new)).otherwise(feature)
    value = js_distance("_base", "n_baseline", "counts", "n_production")
    return joined.select(*keys, feature.alias("feature"), value.alias("value"), "n_baseline", "n_production")


def out_of_range_rows(counts: DataFrame, profile: DataFrame, keys: Sequence[str] = (), bound_keys: Sequence[str] = ()) -> DataFrame:
    """Out-of-bounds rate of numerical columns: non-missing production values
    outside the baseline's ``[lo, hi]`` over all production rows.  They are
    the two overflow bins of the binned counts, so no extra pass is needed.
    Output: ``keys..., feature, value, n_baseline, n_production``; NULL when
    either side has no value."""
    prof = profile.select(*bound_keys, "feature", (F.col("n_rows") - F.col("n_missing")).alias("_nb"))
    on = [*bound_keys, "feature"]
    joined = counts.join(F.broadcast(prof) if not bound_keys else prof, on, "left")
    outside = F.get(F.col("counts"), 0) + F.get(F.col("counts"), BINS + 1)
    nb = F.coalesce(F.col("_nb"), F.lit(0)).cast("bigint")
    value = F.when((nb > 0) & (F.col("n") > 0), F.try_divide(outside.cast("double"), F.col("n_rows")))
    return joined.select(*keys, "feature", value.alias("value"), nb.alias("n_baseline"), F.col("n").alias("n_production"))


def missing_counts(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Rows and missing values per group and column (long)."""
    entries = [
        F.struct(F.lit(c).alias("feature"), is_missing(F.col(c).cast("double")).alias("miss")) for c in columns
    ]
    long = df.select(*keys, F.inline(F.array(*entries)))
    counts = long.groupBy(*keys, "feature").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("miss")).alias("n_missing")
    )
    return counts if keys else for_every(columns, counts).fillna(0)


def null_rate_rows(counts: DataFrame, keys: Sequence[str] = (), n_baseline: Column | None = None) -> DataFrame:
    """Null-value-rate rows ``keys..., feature, value, n_baseline, n_production``:
    missing production values over all production rows; NULL with no rows."""
    nb = n_baseline if n_baseline is not None else F.lit(None).cast("bigint")
    rows = F.coalesce(F.col("n_rows"), F.lit(0))
    return counts.select(
        *keys,
        "feature",
        F.when(rows > 0, F.try_divide(F.col("n_missing").cast("double"), rows)).alias("value"),
        nb.cast("bigint").alias("n_baseline"),
        rows.cast("bigint").alias("n_production"),
    )


# --------------------------------------------------------------------------
# Categorical columns
# --------------------------------------------------------------------------


def category_counts(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., feature, category, n`` for non-NULL values, plus per group and
    feature the row count ``n_all`` (NULLs included) as a row with a NULL category."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in columns]
    long = df.select(*keys, F.inline(F.array(*entries)))
    return long.groupBy(*keys, "feature", "category").agg(F.count(F.lit(1)).alias("n"))


def categorical_rows(
    baseline_counts: DataFrame,
    production_counts: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Chi-squared p-value and out-of-bounds rate per group and feature.

    Baseline categories missing from production add ``a * B / A`` to the
    statistic, so only a left join of production categories onto the
    baseline's is needed, never a cross of groups with categories.  Output:
    ``keys..., feature, p_value, oob_rate, n_baseline, n_production``."""
    base = baseline_counts.where(F.col("category").isNotNull())
    base_tot = base.groupBy("feature").agg(
        F.sum("n").alias("A"), F.count(F.lit(1)).alias("k_base")
    )
    prod = production_counts.join(
        base.select("feature", "category", F.col("n").alias("a")), ["feature", "category"], "left"
    )
    valid = F.col("category").isNotNull()
    # Both totals enter every term of the statistic, so attach them first.
    group_tot = production_counts.where(valid).groupBy(*keys, "feature").agg(F.sum("n").alias("_B"))
    prod = prod.join(F.broadcast(base_tot.withColumnRenamed("A", "_A").drop("k_base")), ["feature"], "left")
    prod = prod.join(group_tot, [*keys, "feature"], "left")
    a = F.coalesce(F.col("a"), F.lit(0)).cast("double")
    b = F.col("n").cast("double")
    term = F.try_divide(F.pow(a * F.col("_B") - b * F.col("_A"), 2), F.col("_A") * F.col("_B") * (a + b))
    per_group = prod.groupBy(*keys, "feature").agg(
        F.coalesce(F.sum(F.when(valid, F.col("n"))), F.lit(0)).alias("B"),
        F.sum("n").alias("n_all"),
        F.count_if(valid & F.col("a").isNull()).alias("k_new"),
        F.coalesce(F.sum(F.when(valid, a)), F.lit(0.0)).alias("a_seen"),
        F.coalesce(F.sum(F.when(valid & F.col("a").isNull(), F.col("n"))), F.lit(0)).alias("oob"),
        F.coalesce(F.sum(F.when(valid, term)), F.lit(0.0)).alias("chi_seen"),
    )
    if not keys:
        # A global comparison reports every feature, even with no production rows.
        spark = production_counts.sparkSession
        listed = spark.createDataFrame([(f,) for f in features], "feature string")
        per_group = listed.join(per_group, ["feature"], "left").fillna(
            {"B": 0, "n_all": 0, "k_new": 0, "a_seen": 0.0, "oob": 0, "chi_seen": 0.0}
        )
    out = per_group.join(F.broadcast(base_tot), ["feature"], "left")
    A = F.coalesce(F.col("A"), F.lit(0)).cast("double")
    B = F.col("B").cast("double")
    chi2 = F.col("chi_seen") + F.try_divide(B, A) * (A - F.col("a_seen"))
    k = F.coalesce(F.col("k_base"), F.lit(0)) + F.col("k_new")
    p_value = F.when(k <= 1, F.lit(1.0)).otherwise(upper_gamma_q((k - 1) / 2.0, chi2 / 2.0))
    has_both = (A > 0) & (B > 0)
    return out.select(
        *keys,
        "feature",
        F.when(has_both, p_value).alias("p_value"),
        F.when(has_both, F.try_divide(F.col("oob").cast("double"), F.col("n_all"))).alias("oob_rate"),
        A.cast("bigint").alias("n_baseline"),
        F.col("B").cast("bigint").alias("n_production"),
    )


def upper_gamma_q(s: Column, x: Column) -> Column:
    """Regularised upper incomplete gamma function ``Q(s, x)``, through the
    Apache Commons Math routine bundled with Spark (one call per feature)."""
    q = F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        s.cast("double"),
        x.cast("double"),
    )
    return q.try_cast("double")


def report_rows(rows: DataFrame, signal: str, metric: str, threshold: float, lower_is_breach: bool = False) -> DataFrame:
    """Add signal, metric, threshold and status to metric rows."""
    return with_status(
        rows.withColumns(
            {"signal": F.lit(signal), "metric": F.lit(metric), "threshold": F.lit(float(threshold))}
        ),
        lower_is_breach,
    )


__all__ = [
    "out_of_range_rows",
    "categorical_rows",
    "category_counts",
    "drift_rows",
    "js_distance",
    "missing_counts",
    "null_rate_rows",
    "report_rows",
]
