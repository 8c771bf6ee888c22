"""Line dedup: blocks of three lines that occur again anywhere are removed.

Every three consecutive lines form a window, and windows overlap.  A window's
first occurrence in the corpus stays; the lines of all later ones go.  Only
hashes and positions travel between documents, and a text is rebuilt from the
stretches between its removed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.arrays import bind, spare_names
from farelens.runtime import land

WINDOW = 3


def line_windows(lines: Column) -> Column:
    """Each window of ``lines``: structs of hash, start and end (one past its last line).

    Blank lines are no part of a window's content, but one that lies inside is covered by it.
    """
    numbered = F.transform(lines, lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    filled = F.filter(numbered, lambda x: x["line"].rlike("[^ \\t-\\r]"))

    def window(all_: Column, i: Column) -> Column:
        content = [all_[i + k]["line"] for k in range(WINDOW)]
        return F.struct(
            F.xxhash64(*content).alias("hash"), all_[i]["at"].alias("start"), (all_[i + WINDOW - 1]["at"] + 1).alias("end")
        )

    return bind(
        filled,
        lambda x: F.when(
            F.size(x) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(x) - WINDOW), lambda i: window(x, i))
        ),
    )


def without_spans(lines: Column, spans: Column) -> Column:
    """``lines`` outside ``spans`` (sorted structs of start and end, which may overlap)."""
    edge = lambda start, end: F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
    opens = F.concat(F.array(edge(F.lit(0), F.lit(0))), spans)
    closes = F.concat(spans, F.array(edge(F.size(lines), F.size(lines))))
    stretches = F.zip_with(opens, closes, lambda a, b: F.slice(lines, a["end"] + 1, F.greatest(b["start"] - a["end"], F.lit(0))))
    return F.flatten(stretches)


def dedup_lines(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text and any others) without repeated three-line blocks.

    Adds n_lines and n_removed; every document stays, if need be with an empty
    text.  The first occurrence is the one in the smallest doc_id (null before
    all), then the smallest position.  Rows equal in doc_id and text count as
    one document, so a repeated row is treated like its first copy.  Texts of
    fewer than three lines with words are left alone; a null text stays null.

    Two windows count as equal if their 64-bit hashes are.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    key, found, left = spare_names(documents, "key", "spans", "kept")
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text"))
    windows = land(
        keyed.select(F.col(key).alias("_key"), F.col("doc_id").alias("_doc"), F.inline(line_windows(lines))), "line_windows"
    )
    place = F.struct("_doc", "_key", "start")
    repeated = windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(~F.col("first").eqNullSafe(F.col("last")))
    later = windows.join(repeated.select("hash", "first"), "hash").where(~place.eqNullSafe(F.col("first")))
    spans = later.groupBy(F.col("_key").alias(key)).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias(found))

    kept = bind(lines, lambda x: without_spans(x, F.col(found)))
    return (
        keyed.join(spans, key, "left")
        .withColumn(left, F.when(F.col(found).isNotNull(), kept))
        .select(
            *[documents[c] for c in documents.columns if c not in ("text", "n_lines", "n_removed")],
            F.when(F.col(left).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
            F.size(lines).alias("n_lines"),
            F.coalesce(F.size(lines) - F.size(left), F.lit(0)).alias("n_removed"),
        )
    )


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the three-line blocks that occur earlier in the corpus."""
    return dedup_lines(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "text", "n_lines", "n_removed")
