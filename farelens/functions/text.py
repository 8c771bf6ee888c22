"""Text helpers: Unicode folding, carrier ids and distance extraction from markup."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make_fold_udf():
    # Built inside a factory so the UDF body is pickled by value and the
    # executors' Python workers do not need this package installed.
    import unicodedata

    @F.pandas_udf(T.StringType())
    def fold(s: pd.Series) -> pd.Series:
        def one(x):
            if x is None or (isinstance(x, float) and x != x):
                return None
            return unicodedata.normalize("NFKD", x).encode("ascii", "ignore").decode("ascii")

        return s.map(one)

    return fold


_FOLD_UDF = None
_ICU_AVAILABLE = None

# ICU's static compatibility decomposition (NFKD when the flag is true).  ICU
# ships with Spark for string collations, so the fold normally runs inside the
# JVM as an ordinary expression; the pandas UDF is the fallback without it.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"
NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def _icu_available() -> bool:
    global _ICU_AVAILABLE
    if _ICU_AVAILABLE is None:
        from pyspark import SparkContext

        sc = SparkContext._active_spark_context
        if sc is None:
            raise RuntimeError("ascii_fold needs a running Spark session")
        try:
            sc._jvm.java.lang.Class.forName(ICU_NORMALIZER)
            _ICU_AVAILABLE = True
        except Exception:
            _ICU_AVAILABLE = False
    return _ICU_AVAILABLE


def ascii_fold(c: Column) -> Column:
    """Unicode NFKD decomposition, then every non-ASCII character deleted.

    ``Malé`` gives ``Male``, the ligature ``ﬁ`` gives ``fi``, and letters with no
    decomposition such as ``ß`` or ``ł`` vanish.  NULL stays NULL.  Spark has no
    normalisation function, so the decomposition calls ICU's static
    ``Normalizer.decompose`` through ``reflect``, which keeps the work on the
    JVM; without ICU a vectorised pandas UDF does the same.
    """
    if _icu_available():
        # ICU throws on NULL input, so NULL rows skip the call.
        decomposed = F.when(
            c.isNotNull(),
            F.call_function("reflect", F.lit(ICU_NORMALIZER), F.lit("decompose"), c, F.lit(True)),
        )
        return F.regexp_replace(decomposed, NON_ASCII_PATTERN, "")
    global _FOLD_UDF
    if _FOLD_UDF is None:
        _FOLD_UDF = _make_fold_udf()
    return _FOLD_UDF(c)


def carrier_id(c: Column, mode: str = "first") -> Column:
    """One carrier id from a list of ids.

    ``first`` takes the first element, NULL for an empty or missing list.
    ``concat`` joins the digits of all ids into one number (``[12, 34]`` gives
    1234), as a stringified list with non-word characters deleted would.
    """
    if mode == "first":
        return F.try_element_at(c, F.lit(1))
    if mode == "concat":
        digits = F.regexp_replace(F.array_join(F.transform(c, lambda x: x.cast("string")), ""), "[^0-9]", "")
        return F.when(F.size(c) > 0, digits.try_cast("bigint"))
    raise ValueError(f"unknown mode {mode!r}")


# Markup patterns: they are valid both in Java regular expressions and in RE2.
COMMENT_PATTERN = r"(?s)<!--.*?-->"
SCRIPT_PATTERN = r"(?is)<script\b.*?</script\s*>"
STYLE_PATTERN = r"(?is)<style\b.*?</style\s*>"
TAG_PATTERN = r"<[^>]*>"
# The distance is every run of non-colon characters between a slash and "km".
KM_PATTERN = r"/([^:]+)km"
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Character references decoded in heading text, as (reference, replacement);
# &amp; comes last so that "&amp;nbsp;" stays the literal text "&nbsp;".
ENTITIES = [
    ("&nbsp;", " "),
    ("&#160;", " "),
    ("&#xa0;", " "),
    ("&#xA0;", " "),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&apos;", "'"),
    ("&amp;", "&"),
]


def strip_markup(html: Column) -> Column:
    """Remove HTML comments, scripts and styles, whose text is not page content."""
    out = F.regexp_replace(html, COMMENT_PATTERN, "")
    out = F.regexp_replace(out, SCRIPT_PATTERN, "")
    return F.regexp_replace(out, STYLE_PATTERN, "")


def first_tag_text(html: Column, tag: str = "h2") -> Column:
    """Text of the first ``tag`` element outside comments and scripts.

    Inner tags are removed and common character references decoded.  NULL if
    the page has no such element.  This is a bounded text extraction, not a DOM.
    """
    body = strip_markup(html)
    element = rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>"
    inner = F.regexp_extract(body, element, 1)
    text = F.regexp_replace(inner, TAG_PATTERN, "")
    for ref, rep in ENTITIES:
        text = F.replace(text, F.lit(ref), F.lit(rep))
    return F.when(body.rlike(element), text)


def is_plain_decimal(c: Column) -> Column:
    """True when the text is a plain decimal number (no exponent, separators or words)."""
    return c.rlike(PLAIN_DECIMAL_PATTERN)


def extract_km(text: Column) -> Column:
    """Kilometres from a heading like ``Distance: 512 miles / 824.5 km``.

    All matches of ``/([^:]+)km`` are joined by single spaces and trimmed; the
    result counts only if it reads as a plain decimal number, otherwise NULL
    (a thousands separator, for instance, gives NULL).
    """
    joined = F.array_join(F.regexp_extract_all(text, F.lit(KM_PATTERN), 1), " ")
    trimmed = F.regexp_replace(joined, r"^\s+|\s+$", "")
    return F.when(is_plain_decimal(trimmed), trimmed.cast("double"))
