"""The model table, its category levels, the train/test split and the design matrix."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.dates import days_between, month_name
from farelens.functions.numbers import log_value

CATEGORICAL = ["country", "carrier_out", "carrier_in", "month_leaving", "month_coming_back"]
NUMERIC = ["direct", "distance_km", "days_spent", "days_quote_dep"]
LABEL = "min_price_log"
KEY = ["request_id", "quote_id"]
SPLIT_SEED = "20202020"
FOLD_SALT = "fold"


def build_features(enriched: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Model table from enriched quotes with a positive price: log-price label and features, and the columns ``also``."""
    rows = enriched.where(F.col("min_price") > 0)
    cols = [
        "request_id",
        "quote_id",
        log_value(F.col("min_price")).alias(LABEL),
        F.col("direct").cast("int").alias("direct"),
        "distance_km",
        days_between(F.col("inbound_date"), F.col("outbound_date")).cast("int").alias("days_spent"),
        days_between(F.col("outbound_date"), F.col("quote_date")).cast("int").alias("days_quote_dep"),
        "country",
        "carrier_out",
        "carrier_in",
        month_name(F.col("outbound_date")).alias("month_leaving"),
        month_name(F.col("inbound_date")).alias("month_coming_back"),
        *also,
    ]
    return rows.select(*cols)


def category_levels(table: DataFrame, cols: list[str] = CATEGORICAL) -> DataFrame:
    """Levels of each categorical feature, sorted by code point; the first is dropped.

    One row per feature and distinct non-NULL value, with its 1-based
    ordinal, the indicator column name ``feature_level`` (NULL for the
    dropped level) and whether it is the dropped level.
    """
    long = table.select(*[F.col(c).cast("string") for c in cols]).unpivot([], cols, "feature", "level")
    levels = long.where(F.col("level").isNotNull()).distinct()
    per_feature = levels.groupBy("feature").agg(F.sort_array(F.collect_list("level")).alias("levels"))
    out = per_feature.select("feature", F.posexplode("levels").alias("pos", "level"))
    return out.select(
        "feature",
        "level",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.when(F.col("pos") > 0, F.concat_ws("_", "feature", "level")).alias("indicator"),
        (F.col("pos") == 0).alias("dropped"),
    )


def level_lists(levels: DataFrame) -> dict[str, list[str]]:
    """Levels per feature in sort order, collected to the driver (one entry per category level)."""
    rows = levels.select("feature", "level", "ordinal").collect()
    out: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["feature"], r["ordinal"])):
        out.setdefault(r["feature"], []).append(r["level"])
    return out


def key_hash(text: Column) -> Column:
    """First eight hex digits of the MD5 of ``text`` (UTF-8) as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def row_key(request_id: str = "request_id", quote_id: str = "quote_id") -> Column:
    """``request_id-quote_id`` in decimal, the text the split hashes."""
    return F.concat_ws("-", F.col(request_id).cast("string"), F.col(quote_id).cast("string"))


def assign_split(table: DataFrame, test_pct: int = 20, folds: int = 5, seed: str = SPLIT_SEED) -> DataFrame:
    """Add ``split`` (train or test) and ``fold`` (0 to folds-1 for train rows) from hashes of the row key.

    A row's assignment depends only on its key, never on partitioning or
    row order, so reruns and repartitioned inputs agree.
    """
    k = row_key()
    test = (key_hash(F.concat(F.lit(seed + ":"), k)) % 100) < test_pct
    fold = (key_hash(F.concat(F.lit(FOLD_SALT + ":"), k)) % folds).cast("int")
    return table.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).withColumn(
        "fold", F.when(~test, fold)
    )


def encoder(levels: dict[str, list[str]], numeric: list[str] = NUMERIC, cols: list[str] = CATEGORICAL):
    """The indexers, the one-hot encoder and the assembler: indicators for every level but the first, then one feature vector.

    Each feature's indexer knows only the kept levels, so the dropped level,
    NULL and unseen values all fall in the extra "unknown" index, which
    ``dropLast`` removes: they encode as all zeros.  The vector slots carry
    the names ``feature_level`` for importances.
    """
    stages = []
    for c in cols:
        kept = levels.get(c, [])[1:]
        stages.append(StringIndexerModel.from_labels(kept, inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
    ohe = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in cols], outputCols=[f"{c}__vec" for c in cols], dropLast=True
    )
    assembler = VectorAssembler(inputCols=numeric + [f"{c}__vec" for c in cols], outputCol="features")
    return stages, ohe, assembler


def design_matrix(table: DataFrame, levels: dict[str, list[str]], numeric: list[str] = NUMERIC,
                  cols: list[str] = CATEGORICAL) -> DataFrame:
    """Rows with every numeric feature present, with the ``features`` vector and ``label``."""
    indexers, ohe, assembler = encoder(levels, numeric, cols)
    rows = table.dropna(subset=numeric)
    for stage in indexers:
        rows = stage.transform(rows)
    rows = ohe.fit(rows).transform(rows)
    rows = assembler.transform(rows)
    # The non-zero slots of each row, known from the encoding: the numeric
    # values, then one indicator per categorical feature whose level is kept.
    entries = [F.struct(F.lit(j).alias("i"), F.col(c).cast("double").alias("v")) for j, c in enumerate(numeric)]
    offset = len(numeric)
    for c in cols:
        size = len(levels.get(c, [])[1:])
        idx = F.col(f"{c}__idx").cast("int")
        entries.append(F.when(idx < size, F.struct((F.lit(offset) + idx).alias("i"), F.lit(1.0).alias("v"))))
        offset += size
    rows = rows.withColumn("entries", F.filter(F.array(*entries), lambda e: e.isNotNull()))
    keep = [c for c in rows.columns if not c.endswith("__idx") and not c.endswith("__vec")]
    return rows.select(*keep).withColumn("label", F.col(LABEL))


def slot_names(df: DataFrame, col: str = "features") -> list[str]:
    """Names of the vector slots of ``col`` from its ML attribute metadata."""
    meta = df.schema[col].metadata.get("ml_attr", {})
    names: dict[int, str] = {}
    for group in meta.get("attrs", {}).values():
        for attr in group:
            names[attr["idx"]] = attr["name"]
    out = [names.get(i, f"f{i}") for i in range(meta.get("num_attrs", len(names)))]
    # Encoded slots are named after their vector column; report them as feature_level.
    return [n.replace("__vec_", "_", 1) for n in out]
