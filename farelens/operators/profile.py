"""Profiling and grouped summaries: shapes, schemas, counts, quantiles, histograms, box plots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.relational import is_missing

QUARTILES = [0.25, 0.5, 0.75]


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts as one row (``n_rows`` bigint, ``n_columns`` int)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("int")
    )


def schema_report(df: DataFrame) -> DataFrame:
    """Column names and simple type names in table order, positions from 1."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, spark_type string"
    return df.sparkSession.createDataFrame(rows, schema)


def quantiles(value: Column, probs: list[float], exact: bool = True, accuracy: int = 10000,
              frequency: Column | None = None) -> Column:
    """Array of quantiles of ``value``.

    Exact quantiles interpolate linearly at position ``(n - 1) * q``; they keep
    a count per distinct value of each group, combined map-side.  With
    ``exact=False`` a bounded-memory sketch returns stored values whose rank
    is within ``n / accuracy`` of the target.
    """
    arr = F.array(*[F.lit(float(p)) for p in probs])
    if exact:
        if frequency is not None:
            return F.percentile(value, arr, frequency)
        return F.percentile(value, arr)
    return F.percentile_approx(value, arr, accuracy)


def describe_numeric(df: DataFrame, cols: list[str], exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column, one row per column."""
    parts = []
    for c in cols:
        v = F.col(c).cast("double")
        q = quantiles(v, QUARTILES, exact)
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).cast("bigint").alias("n"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("std"),
                F.min(v).alias("min"),
                q[0].alias("p25"),
                q[1].alias("p50"),
                q[2].alias("p75"),
                F.max(v).alias("max"),
            )
        )
    return df.agg(F.array(*parts).alias("s")).select(F.inline("s"))


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-NULL count, distinct count, most frequent value (ties to the smallest) and its frequency.

    The text columns are unpivoted into ``(column_name, value)`` pairs and
    counted once per pair; each column's summary is then a small aggregate
    over its distinct values.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value")))
    out = counts.groupBy("column_name").agg(
        F.sum("cnt").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        best.alias("best"),
    )
    out = out.select(
        "column_name", "n", "n_distinct", F.col("best.value").alias("top"), (-F.col("best.neg")).cast("bigint").alias("freq")
    )
    # Columns with no non-NULL value still get a row.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(out, "column_name", "left").select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "top",
        "freq",
    )


def group_size(df: DataFrame, key: str, name: str = "n_quotes") -> DataFrame:
    """Rows per non-NULL ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def group_mean_count(df: DataFrame, key: str, value: str, mean_name: str = "mean_price",
                     count_name: str = "n_prices") -> DataFrame:
    """Mean and non-NULL count of ``value`` per non-NULL ``key``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(value).alias(mean_name), F.count(value).cast("bigint").alias(count_name))
    )


def group_median_count(df: DataFrame, key: str, value: str, counted: str | None = None,
                       median_name: str = "median_price", count_name: str = "n_quotes",
                       exact: bool = True) -> DataFrame:
    """Median of ``value`` and count of non-NULL ``counted`` (all rows if None) per non-NULL ``key``."""
    cnt = F.count(F.lit(1)) if counted is None else F.count(F.col(counted))
    med = quantiles(F.col(value).cast("double"), [0.5], exact)[0]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(med.alias(median_name), cnt.cast("bigint").alias(count_name))
    )


def group_median_of_distinct(df: DataFrame, key: str, value: str, median_name: str, count_name: str = "n_quotes",
                             accuracy: int = 10000) -> DataFrame:
    """Exact median of ``value`` and row count per non-NULL ``key``, for values that hardly ever repeat.

    Counting every distinct value would gather a whole group in one task.  So
    a sketch first finds two values close to either side of each median.  The
    rows below them are only counted, those above are left out, and the few in
    between are sorted.  Rows without a ``value`` do not count.  ``df`` is read
    twice.
    """
    near = 5 / accuracy  # the sketch is off by one part in ``accuracy`` at most
    rows = df.select(F.col(key).alias("key"), F.col(value).cast("double").alias("value")).dropna()
    around = F.percentile_approx("value", [0.5 - near, 0.5 + near], accuracy)
    groups = rows.groupBy("key").agg(around.alias("around"), F.count(F.lit(1)).alias("n"))
    middle = F.when(F.col("value") >= F.col("around")[0], F.col("value"))
    counted = (
        rows.join(groups, "key").where(F.col("value") <= F.col("around")[1])
        .groupBy("key", "n", middle.alias("value")).agg(F.count(F.lit(1)).alias("copies"))
    )
    # The rows below have no value here and come first.
    up_to = F.sum("copies").over(Window.partitionBy("key").orderBy(F.col("value").asc_nulls_first()))
    upper, lower = (F.min(F.when(reached, F.col("value"))) for reached in (F.col("up_to") * 2 > F.col("n"), F.col("up_to") * 2 >= F.col("n")))
    medians = counted.withColumn("up_to", up_to).groupBy("key", "n").agg(((lower + upper) / 2).alias("median"))
    return medians.select("key", "median", "n").toDF(key, median_name, count_name)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` (NULL included once if present)."""
    return df.select(col).distinct()


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` with NULL counted as one value, and without it.

    ``count_distinct`` skips NULL, so the NULL-inclusive count adds one when
    any row is NULL.
    """
    return df.agg(
        (F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))).cast("bigint").alias("n_with_null"),
        F.count_distinct(col).cast("bigint").alias("n_non_null"),
    )


def null_report(df: DataFrame) -> DataFrame:
    """Per column, the number of missing values (NULL, or NaN for floats) and whether any exist."""
    aggs = [F.sum(F.when(is_missing(df, c), 1).otherwise(0)).cast("bigint").alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    stack = F.array(
        *[F.struct(F.lit(i + 1).alias("pos"), F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("n_null"))
          for i, c in enumerate(df.columns)]
    )
    return (
        wide.select(F.inline(stack))
        .select("column_name", F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"))
        .withColumn("has_null", F.col("n_null") > 0)
    )


def missingness_patterns(df: DataFrame) -> DataFrame:
    """Rows per combination of missing columns, listed comma-separated in table order."""
    pattern = F.concat_ws(",", *[F.when(is_missing(df, c), F.lit(c)) for c in df.columns])
    return df.groupBy(pattern.alias("null_columns")).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def duplicate_report(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Whether whole rows (over ``cols``) repeat and how many surplus copies exist; removes nothing.

    NULLs compare equal here, as grouping treats them.
    """
    cols = cols or df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    out = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    )
    out = out.withColumn("surplus_copies", (F.col("n_rows") - F.col("n_distinct")).cast("bigint"))
    return out.withColumn("has_duplicates", F.col("surplus_copies") > 0)


def value_range(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Smallest and largest non-NULL value of ``col`` as Python floats (one bounded row)."""
    row = df.agg(F.min(F.col(col).cast("double")).alias("lo"), F.max(F.col(col).cast("double")).alias("hi")).first()
    return row["lo"], row["hi"]


def bin_edges(lo: float | None, hi: float | None, bins: int) -> tuple[float | None, float | None]:
    """Equal-width range: ``(lo, w)``; a constant column is widened by 0.5 on each side."""
    if lo is None or hi is None:
        return None, None
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, (hi - lo) / bins


def bin_index(value: Column, lo: float, width: float, bins: int) -> Column:
    """Bin of ``value``: ``min(floor((value - lo) / width), bins - 1)``, so the maximum lands in the last bin."""
    return F.least(F.floor((value - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")


def histogram(df: DataFrame, col: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram with every bin present (empty bins have ``n = 0``).

    The range is one small aggregate; bin indexes are then plain column
    arithmetic with the range as literals, counted with a map-side combined
    aggregate and joined to the ``bins`` bin numbers so empty bins remain.
    """
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo, width = bin_edges(*value_range(values, "x"), bins)
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select(
            "bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
            F.lit(0).cast("bigint").alias("n"),
        )
    counts = values.groupBy(bin_index(F.col("x"), lo, width, bins).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def histogram2d(df: DataFrame, x: str, y: str, x_bins: int = 20, y_bins: int = 20) -> DataFrame:
    """Counts per ``(x_bin, y_bin)`` cell holding at least one row; each axis binned as in ``histogram``."""
    values = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    row = values.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    x_lo, x_w = bin_edges(row[0], row[1], x_bins)
    y_lo, y_w = bin_edges(row[2], row[3], y_bins)
    if x_lo is None:
        return df.sparkSession.createDataFrame([], "x_bin int, y_bin int, n bigint")
    return values.groupBy(
        bin_index(F.col("x"), x_lo, x_w, x_bins).alias("x_bin"), bin_index(F.col("y"), y_lo, y_w, y_bins).alias("y_bin")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def box_stats(df: DataFrame, key: str, value: str, exact: bool = True) -> DataFrame:
    """Box-plot numbers per group: quartiles, whiskers, notches and outlier count.

    Whiskers are the most extreme values within 1.5 IQR of the box but never
    inside it; notches are ``median -/+ 1.57 * IQR / sqrt(n)``.  The rows are
    first reduced to ``(key, value, copies)``, combined map-side, so the
    quartile pass and the whisker pass both run over distinct values rather
    than rows, and a hot group costs its distinct values, not its rows.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        F.col(key).alias("k"), F.col(value).cast("double").alias("v")
    )
    vc = rows.groupBy("k", "v").agg(F.count(F.lit(1)).alias("c"))
    q = quantiles(F.col("v"), QUARTILES, exact, frequency=F.col("c") if exact else None)
    stats = vc.groupBy("k").agg(F.sum("c").cast("bigint").alias("n"), q.alias("q")).select(
        "k", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )
    stats = stats.withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = vc.join(stats.select("k", "q1", "q3", "iqr"), "k")
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    # A value below the low fence is below the low whisker and vice versa:
    # the whisker is the smallest value at or above the fence, or q1 when no
    # value lies between the fence and q1.  The same holds at the top.
    whiskers = joined.groupBy("k").agg(
        F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("lo_in"),
        F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("hi_in"),
        F.sum(F.when((F.col("v") < low_fence) | (F.col("v") > high_fence), F.col("c")).otherwise(0)).alias("n_out"),
    )
    return stats.join(whiskers, "k").select(
        F.col("k").alias(key),
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("lo_in"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("hi_in"), F.col("q3")).alias("whisker_high"),
        (F.col("median") - 1.57 * F.col("iqr") / F.sqrt(F.col("n"))).alias("notch_low"),
        (F.col("median") + 1.57 * F.col("iqr") / F.sqrt(F.col("n"))).alias("notch_high"),
        F.col("n_out").cast("bigint").alias("n_outliers"),
    )


def mean_of_medians(medians: DataFrame, key: str, value: str, exclude=None) -> DataFrame:
    """Plain mean of per-group values leaving out the group ``exclude``; NULL values ignored."""
    rows = medians if exclude is None else medians.where(~F.col(key).eqNullSafe(F.lit(exclude)))
    return rows.agg(F.avg(value).alias("mean_median"), F.count(value).cast("bigint").alias("n_carriers"))


def distinct_list(df: DataFrame, col: str, sep: str = ", ") -> Column:
    """Aggregate expression: the sorted distinct non-NULL values of ``col`` joined by ``sep``."""
    return F.array_join(F.sort_array(F.collect_set(col)), sep)


def filter_funnel(stages: list[tuple[str, DataFrame]], n_columns: int, copies: str) -> DataFrame:
    """Table shape after each labelled stage, numbered from 1, as one union of small sums.

    Each row of a stage stands for as many rows of the table, which has
    ``n_columns``, as its column ``copies`` says.
    """
    parts = [
        s.agg(F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("n_rows")).select(
            F.lit(i + 1).cast("int").alias("step"), F.lit(label).alias("stage"), "n_rows",
            F.lit(n_columns).cast("int").alias("n_columns"),
        )
        for i, (label, s) in enumerate(stages)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_map(df: DataFrame, key: str, value: str) -> DataFrame:
    """Fold a small key-unique table into one map; a repeated key fails the job.

    The map is one row by design, so ``df`` must be bounded (one row per
    airport, say), never a fact table.
    """
    m = F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value))))
    return df.where(F.col(key).isNotNull()).agg(m.alias("lookup")).select(
        F.coalesce("lookup", F.create_map().cast(T.MapType(T.StringType(), T.DoubleType()))).alias("lookup")
    ).withColumn("n_keys", F.size("lookup").cast("bigint"))
