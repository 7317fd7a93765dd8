"""Summary statistics: length statistics, histograms, quantiles, null counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papergraph.functions import text


def _lengths(df: DataFrame, column: str, unit: str = "chars") -> DataFrame:
    c = F.coalesce(F.col(column), F.lit(""))
    if unit == "chars":
        length = text.code_points(c)
    elif unit == "words":
        length = F.size(text.whitespace_tokens(c))
    else:
        raise ValueError(f"unknown unit {unit!r}")
    return df.select(length.cast("long").alias("len"))


def _order_statistics(lengths: DataFrame, n: int, positions: dict[str, float]) -> dict:
    """Exact interpolated percentiles from the histogram of the values.

    The lengths are first counted per distinct value (a partial aggregate), so
    only the histogram -- bounded by the number of distinct lengths, not by the
    number of papers -- is ordered to find the order statistics.
    """
    if n == 0:
        return {name: None for name in positions}
    hist = lengths.groupBy("len").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.orderBy("len").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("cum", F.sum("cnt").over(w))
    aggs, ranks = [], {}
    for name, p in positions.items():
        pos = (n - 1) * p
        lo, hi = int(pos // 1), int(-(-pos // 1))
        ranks[name] = (lo, hi, pos - lo)
        aggs.append(F.min(F.when(F.col("cum") > lo, F.col("len"))).alias(f"{name}_lo"))
        aggs.append(F.min(F.when(F.col("cum") > hi, F.col("len"))).alias(f"{name}_hi"))
    row = hist.agg(*aggs).first()
    out = {}
    for name, (lo, hi, frac) in ranks.items():
        a, b = row[f"{name}_lo"], row[f"{name}_hi"]
        out[name] = float(a) + frac * (float(b) - float(a))
    return out


def length_stats(df: DataFrame, column: str, unit: str = "chars") -> DataFrame:
    """n, mean, median, population deviation (2 places) and 1st/99th percentiles
    (whole numbers), all rounded half-even; percentiles interpolate linearly
    between order statistics at position (n-1)p."""
    spark = df.sparkSession
    lengths = _lengths(df, column, unit)
    summary = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("len").alias("mean"),
                          F.stddev_pop("len").alias("sd")).first()
    n = int(summary["n"])
    pct = _order_statistics(lengths, n, {"median": 0.5, "p01": 0.01, "p99": 0.99})
    row = [(n, summary["mean"], pct["median"], summary["sd"], pct["p01"], pct["p99"])]
    raw = spark.createDataFrame(row, "n long, mean double, median double, sd double, "
                                     "p01 double, p99 double")
    return raw.select(
        "n",
        F.bround("mean", 2).alias("mean"),
        F.bround("median", 2).alias("median"),
        F.bround("sd", 2).alias("stddev"),
        F.bround("p01", 0).alias("p01"),
        F.bround("p99", 0).alias("p99"),
    )


def length_histogram(df: DataFrame, column: str, bins: int = 200, unit: str = "chars") -> DataFrame:
    """Equal-width bins from the shortest to the longest length, empty bins included.

    Bin b holds lengths in [min + b w, min + (b+1) w), the last bin is closed;
    with max = min there is one bin.  The bin of a length is found with exact
    integer arithmetic, (len - min) * bins div (max - min).
    """
    spark = df.sparkSession
    lengths = _lengths(df, column, unit)
    mm = lengths.agg(F.min("len").alias("lo"), F.max("len").alias("hi")).first()
    if mm["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n long")
    lo, hi = int(mm["lo"]), int(mm["hi"])
    nbins = bins if hi > lo else 1
    width = (hi - lo) / bins if hi > lo else 0.0
    if hi > lo:
        b = F.expr(f"least(((len - {lo}) * {bins}) div {hi - lo}, {bins - 1})")
    else:
        b = F.lit(0)
    counts = lengths.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(nbins).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def approx_length_quantiles(df: DataFrame, column: str, qs, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of lengths in one pass with bounded memory (GK sketch)."""
    lengths = _lengths(df, column, "chars")
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    approx = lengths.agg(F.percentile_approx("len", qarr, accuracy).alias("vals"))
    zipped = approx.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("vals").alias("length"))).alias("z"))
    return (zipped.select(F.col("z.q").alias("q"), F.col("z.length").cast("long").alias("length"))
            .filter(F.col("length").isNotNull()))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows where each column is null (empty strings and arrays are not null)."""
    columns = columns or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "nulls").select(
        "column_name", F.col("nulls").cast("long").alias("nulls"))
