"""Jobs over the landing log of fare-service answers.

They reduce the log to current landings, report its health, list what must
still be fetched, validate bodies, and turn usable bodies into the tidy quote
table.  Bodies are decoded once on the map side; every shuffle carries only
landing metadata or decoded quote rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.dates import parse_day
from farelens.functions.text import ascii_fold, carrier_id
from farelens.runtime import land, new_path, read_current, write_version
from farelens.sources.responses import (
    LANDING_KEY,
    META_COLUMNS,
    is_usable,
    landing_outcome,
    latest_first,
    parse_responses,
)
from farelens.sources.tables import QUOTE_COLUMNS, fare_quotes, quote_requests, quote_responses

TIDY_COLUMNS = QUOTE_COLUMNS


def landing_metadata(responses: DataFrame) -> DataFrame:
    """Distinct landings without bodies: ``request_id, attempt, fetched_at, status``.

    Repeated rows are copies of one landing, so removing repeats on the
    metadata alone never shuffles a body.
    """
    return responses.select("request_id", "attempt", "fetched_at", "status").distinct()


def latest_response_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """One current landing per request, whatever its status, and the number of landings seen."""
    meta = landing_metadata(quote_responses(spark, folder))
    best = F.max(F.struct("fetched_at", "attempt", "status")).alias("b")
    out = meta.groupBy("request_id").agg(best, F.count_distinct("attempt", "fetched_at").cast("bigint").alias("n_landings"))
    return out.select("request_id", "b.attempt", "b.fetched_at", "b.status", "n_landings")


LATEST_RESPONSE_PER_REQUEST_SQL = """
WITH l AS (SELECT DISTINCT request_id, attempt, fetched_at, status FROM quote_responses)
SELECT request_id,
       arg_max(attempt, (fetched_at, attempt)) AS attempt,
       max(fetched_at) AS fetched_at,
       arg_max(status, (fetched_at, attempt)) AS status,
       CAST(count(DISTINCT (attempt, fetched_at)) AS BIGINT) AS n_landings
FROM l GROUP BY request_id
"""


def response_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landings and distinct requests per fetch day and HTTP status."""
    meta = landing_metadata(quote_responses(spark, folder))
    return meta.groupBy(F.to_date("fetched_at").alias("fetch_day"), "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_landings"),
        F.count_distinct("request_id").cast("bigint").alias("n_requests"),
    )


RESPONSE_STATUS_SUMMARY_SQL = """
SELECT CAST(fetched_at AS DATE) AS fetch_day, status, CAST(count(*) AS BIGINT) AS n_landings,
       CAST(count(DISTINCT request_id) AS BIGINT) AS n_requests
FROM (SELECT DISTINCT * FROM quote_responses) GROUP BY 1, 2
"""


FLAG_COLUMNS = [*META_COLUMNS, "outcome", "n_quotes"]


def has_answer() -> Column:
    """Whether a landing's ``outcome`` makes it usable."""
    return F.col("outcome").isin("ok", "empty")


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Decoded landings with their ``outcome`` and, for usable ones, their number of quotes."""
    flagged = parsed.withColumn("outcome", landing_outcome(F.col("status"), F.col("doc")))
    return flagged.withColumn("n_quotes", F.when(has_answer(), F.size("doc.Quotes").cast("bigint")))


def landing_flags(responses: DataFrame) -> DataFrame:
    """Distinct landings with their outcome and quote count, decided on the map side."""
    return with_outcome(parse_responses(responses)).select(*FLAG_COLUMNS).distinct()


def pending_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned requests without a usable landing, with attempts so far and the last status."""
    flags = landing_flags(responses)
    per_request = flags.groupBy("request_id").agg(
        F.max(F.col("outcome").isin("ok", "empty")).alias("has_usable"),
        F.count_distinct("attempt").cast("bigint").alias("attempts"),
        F.max(F.struct("fetched_at", "attempt", "status")).alias("last"),
    )
    joined = requests.select("request_id", "url").join(per_request, "request_id", "left")
    return joined.where(~F.coalesce(F.col("has_usable"), F.lit(False))).select(
        "request_id",
        "url",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last.status").alias("last_status"),
    )


def resume_pending_requests(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """The planned requests that still lack a usable landing, written as the next fetch list.

    Requests with a usable landing never appear, so a restarted fetch run asks
    only for what is missing; rerunning on the same inputs gives the same list.
    """
    out = pending_requests(quote_requests(spark, folder), quote_responses(spark, folder))
    return land(out, "pending_requests") if write else out


USABLE_SQL = ("coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' "
              "AND json_type(body, '$.Quotes') = 'ARRAY' END, false)")

RESUME_PENDING_REQUESTS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM quote_responses),
a AS (SELECT request_id, bool_or({USABLE_SQL}) AS has_usable, count(DISTINCT attempt) AS attempts,
             arg_max(status, (fetched_at, attempt)) AS last_status
      FROM l GROUP BY request_id)
SELECT r.request_id, r.url, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts, a.last_status
FROM quote_requests r LEFT JOIN a USING (request_id)
WHERE NOT coalesce(a.has_usable, false)
"""


def validate_quote_responses(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """Classify every distinct landing as ok, empty, http_error or malformed, with its quote count.

    With ``write`` the malformed landings go to a quarantine table with their
    bodies, as they were landed, and the counts per outcome to a small report.
    The bodies are found by the keys of the malformed landings, a short list.
    """
    responses = quote_responses(spark, folder)
    flags = landing_flags(responses)
    if not write:
        return flags
    landed = land(flags, "landing_outcomes")
    malformed = landed.where(F.col("outcome") == "malformed").select(*LANDING_KEY)
    land(responses.join(malformed, LANDING_KEY, "left_semi"), "malformed_landings")
    land(landed.groupBy("outcome").agg(F.count(F.lit(1)).cast("bigint").alias("n_landings")), "landing_outcome_counts")
    return landed


VALIDATE_QUOTE_RESPONSES_SQL = f"""
SELECT request_id, attempt, fetched_at, status,
       CASE WHEN status <> 200 THEN 'http_error'
            WHEN NOT ({USABLE_SQL}) THEN 'malformed'
            WHEN json_array_length(CASE WHEN {USABLE_SQL} THEN body END, '$.Quotes') = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       CASE WHEN {USABLE_SQL} THEN CAST(json_array_length(CASE WHEN {USABLE_SQL} THEN body END, '$.Quotes') AS BIGINT) END AS n_quotes
FROM (SELECT DISTINCT * FROM quote_responses)
"""


def listed_in_usable(responses: DataFrame, field: str) -> DataFrame:
    """The elements of array ``field`` of each usable landing, beside the landing's key.

    Unusable landings list nothing.  They are not filtered out, because Spark
    would run such a filter before the decoding and decode every body twice.
    """
    parsed = parse_responses(responses)
    return parsed.select(*LANDING_KEY, F.inline(F.when(is_usable(F.col("status"), F.col("doc")), F.col("doc")[field])))


def carrier_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier ids that carry two or more distinct names across usable landings."""
    carriers = listed_in_usable(quote_responses(spark, folder), "Carriers").select(
        *LANDING_KEY, F.col("CarrierId").alias("carrier_id"), F.col("Name").alias("name")
    ).distinct()
    out = carriers.where(F.col("carrier_id").isNotNull()).groupBy("carrier_id").agg(
        F.sort_array(F.collect_set("name")).alias("names"),
        F.count_distinct("request_id", "attempt").cast("bigint").alias("n_landings"),
    )
    return out.where(F.size("names") >= 2)


def response_places(spark: SparkSession, folder: str) -> DataFrame:
    """The place dimension of usable landings: each folded place and how many landings list it."""
    listed = listed_in_usable(quote_responses(spark, folder), "Places").select(
        *LANDING_KEY, F.col("PlaceId").alias("place_id"), F.col("IataCode").alias("iata"), "CityName", "CountryName"
    )
    # Names are folded once each, not once for every landing that lists them.
    spelt = land(listed.distinct(), "listed_places")
    names = spelt.select("CityName", "CountryName").distinct().select(
        "CityName", "CountryName", ascii_fold(F.col("CityName")).alias("city"), ascii_fold(F.col("CountryName")).alias("country")
    )
    same = F.col("l.CityName").eqNullSafe(F.col("n.CityName")) & F.col("l.CountryName").eqNullSafe(F.col("n.CountryName"))
    places = spelt.alias("l").join(names.alias("n"), same).select(*LANDING_KEY, "place_id", "iata", "city", "country")
    return places.groupBy("place_id", "iata", "city", "country").agg(
        F.count_distinct("request_id", "attempt").cast("bigint").alias("n_landings")
    )


CARRIER_NAME_CONFLICTS_SQL = f"""
WITH u AS (SELECT DISTINCT request_id, attempt, body FROM quote_responses WHERE {USABLE_SQL}),
c AS (SELECT DISTINCT request_id, attempt, e.CarrierId AS carrier_id, e.Name AS name
      FROM (SELECT request_id, attempt,
                   unnest(json_transform(coalesce(json_extract(body, '$.Carriers'), '[]'),
                                         '[{{"CarrierId":"BIGINT","Name":"VARCHAR"}}]')) AS e FROM u))
SELECT carrier_id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
       CAST(count(DISTINCT (request_id, attempt)) AS BIGINT) AS n_landings
FROM c WHERE carrier_id IS NOT NULL GROUP BY carrier_id
HAVING count(DISTINCT name) >= 2
"""


def _response_places_sql() -> str:
    from farelens.plans.market import fold_sql

    return f"""
WITH u AS (SELECT DISTINCT request_id, attempt, body FROM quote_responses WHERE {USABLE_SQL}),
p AS (SELECT DISTINCT request_id, attempt, e.PlaceId AS place_id, e.IataCode AS iata,
             {fold_sql('e.CityName')} AS city, {fold_sql('e.CountryName')} AS country
      FROM (SELECT request_id, attempt,
                   unnest(json_transform(coalesce(json_extract(body, '$.Places'), '[]'),
                          '[{{"PlaceId":"BIGINT","IataCode":"VARCHAR","CityName":"VARCHAR","CountryName":"VARCHAR"}}]')) AS e
            FROM u))
SELECT place_id, iata, city, country, CAST(count(DISTINCT (request_id, attempt)) AS BIGINT) AS n_landings
FROM p GROUP BY ALL
"""


RESPONSE_PLACES_SQL = _response_places_sql()


def first_by_id(arr: Column, field: str) -> Column:
    """Map from id to element, keeping each id's first element; elements without an id are left out."""
    ids = F.transform(arr, lambda e: e[field])
    first = F.filter(arr, lambda e, i: e[field].isNotNull() & (F.array_position(ids, e[field]) == i + 1))
    return F.map_from_arrays(F.transform(first, lambda e: e[field]), first)


def decode_landings(responses: DataFrame) -> DataFrame:
    """Every landing decoded once: its metadata, outcome and quote count beside one row per tidy quote.

    A landing without quotes keeps one row, with ``is_quote`` false, so the
    result also tells which landings were empty, failed or malformed.

    Places and carriers are looked up inside each landing's own document, so
    ids never match across responses and no join or shuffle is needed.  Each
    response's places and carriers are first folded into maps from id to its
    first entry (an id repeated in one response keeps its first entry), once
    per response; every quote then reads its place and carriers from those
    maps before the quote array is exploded.
    """
    keyed = with_outcome(parse_responses(responses)).select(
        *FLAG_COLUMNS,
        F.when(has_answer(), F.col("doc.Quotes")).alias("quotes"),
        first_by_id(F.col("doc.Places"), "PlaceId").alias("places"),
        first_by_id(F.col("doc.Carriers"), "CarrierId").alias("carriers"),
    )

    def one(q):
        place = F.try_element_at(F.col("places"), q["OutboundLeg"]["DestinationId"])
        out_carrier = F.try_element_at(F.col("carriers"), carrier_id(q["OutboundLeg"]["CarrierIds"]))
        in_carrier = F.try_element_at(F.col("carriers"), carrier_id(q["InboundLeg"]["CarrierIds"]))
        return F.struct(
            q["QuoteId"].alias("quote_id"),
            q["MinPrice"].alias("min_price"),
            q["Direct"].alias("direct"),
            parse_day(q["OutboundLeg"]["DepartureDate"]).alias("outbound_date"),
            parse_day(q["InboundLeg"]["DepartureDate"]).alias("inbound_date"),
            parse_day(q["QuoteDateTime"]).alias("quote_date"),
            place["CityName"].alias("city_raw"),
            place["CountryName"].alias("country_raw"),
            place["IataCode"].alias("iata"),
            out_carrier["Name"].alias("carrier_out"),
            in_carrier["Name"].alias("carrier_in"),
        )

    rows = keyed.select(*FLAG_COLUMNS, F.explode_outer(F.transform(F.col("quotes"), one)).alias("quote"))
    rows = rows.select(*FLAG_COLUMNS, F.col("quote").isNotNull().alias("is_quote"), "quote.*")
    return rows.withColumns({"city": ascii_fold(F.col("city_raw")), "country": ascii_fold(F.col("country_raw"))}).drop(
        "city_raw", "country_raw"
    )


def latest_of_each_request(rows: DataFrame) -> DataFrame:
    """The rows of each request's latest usable landing: by fetch time, then highest attempt.

    Rows without a fetch time count as older than any landing.  A request has
    a few landings of a few hundred quotes, so its window stays small, and the
    shuffle by request also serves a later removal of repeats.  Unusable
    landings are dropped behind the window: a filter before it would be
    pushed below the decoding and decode every body again.
    """
    newest = F.max(F.when(has_answer(), latest_first())).over(Window.partitionBy("request_id"))
    ranked = rows.withColumn("newest", newest)
    return ranked.where(has_answer() & latest_first().eqNullSafe(F.col("newest"))).drop("newest")


def current_tidy_quotes(responses: DataFrame) -> DataFrame:
    """Tidy quotes of each request's current usable landing (latest fetch, then highest attempt)."""
    return _current_quotes(decode_landings(responses))


def _current_quotes(decoded: DataFrame) -> DataFrame:
    return latest_of_each_request(decoded).where("is_quote").select(*TIDY_COLUMNS).distinct()


def ingest_responses(responses: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the tidy quote table of landed responses, and the landings that gave none for an error.

    The decoded landings are written first, so both tables come from one pass over the bodies.
    """
    decoded = land(decode_landings(responses), "decoded_landings")
    decoded.where(~has_answer()).select(*FLAG_COLUMNS).distinct().write.mode("errorifexists").parquet(quarantine_path)
    _current_quotes(decoded).write.mode("errorifexists").parquet(table_path)
    return responses.sparkSession.read.parquet(table_path)


def ingest_tidy_quotes(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """Turn landed JSON responses into the tidy quote table, written as Parquet.

    Each request contributes the quotes of its current usable landing; error
    and malformed landings are left out and written to a quarantine table.
    The result depends only on the landing log, so a rerun after a stop gives
    the same table.
    """
    responses = quote_responses(spark, folder)
    if not write:
        return current_tidy_quotes(responses)
    return ingest_responses(responses, new_path(spark, "tidy_quotes"), new_path(spark, "landing_quarantine"))


def _ingest_sql() -> str:
    quote_type = ('[{"QuoteId":"BIGINT","MinPrice":"DOUBLE","Direct":"BOOLEAN","QuoteDateTime":"VARCHAR",'
                  '"OutboundLeg":{"CarrierIds":["BIGINT"],"DestinationId":"BIGINT","DepartureDate":"VARCHAR"},'
                  '"InboundLeg":{"CarrierIds":["BIGINT"],"DestinationId":"BIGINT","DepartureDate":"VARCHAR"}}]')
    place_type = '[{"PlaceId":"BIGINT","IataCode":"VARCHAR","CityName":"VARCHAR","CountryName":"VARCHAR"}]'
    carrier_type = '[{"CarrierId":"BIGINT","Name":"VARCHAR"}]'
    from farelens.plans.market import fold_sql

    return f"""
WITH w AS (
  SELECT * FROM (SELECT DISTINCT * FROM quote_responses) WHERE {USABLE_SQL}
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, attempt DESC) = 1),
q AS (SELECT request_id, unnest(json_transform(json_extract(body, '$.Quotes'), '{quote_type}')) AS q FROM w),
pl AS (SELECT request_id, unnest(json_transform(coalesce(json_extract(body, '$.Places'), '[]'), '{place_type}')) AS p,
              unnest(range(1, 1 + CAST(json_array_length(coalesce(json_extract(body, '$.Places'), '[]')) AS BIGINT))) AS i FROM w),
p1 AS (SELECT request_id, p.PlaceId AS place_id, p.IataCode AS iata, p.CityName AS city, p.CountryName AS country FROM pl
       QUALIFY row_number() OVER (PARTITION BY request_id, p.PlaceId ORDER BY i) = 1),
cl AS (SELECT request_id, unnest(json_transform(coalesce(json_extract(body, '$.Carriers'), '[]'), '{carrier_type}')) AS c,
              unnest(range(1, 1 + CAST(json_array_length(coalesce(json_extract(body, '$.Carriers'), '[]')) AS BIGINT))) AS i FROM w),
c1 AS (SELECT request_id, c.CarrierId AS carrier_id, c.Name AS name FROM cl
       QUALIFY row_number() OVER (PARTITION BY request_id, c.CarrierId ORDER BY i) = 1)
SELECT DISTINCT q.request_id, q.q.QuoteId AS quote_id, q.q.MinPrice AS min_price, q.q.Direct AS direct,
       try_cast(substr(q.q.OutboundLeg.DepartureDate, 1, 10) AS DATE) AS outbound_date,
       try_cast(substr(q.q.InboundLeg.DepartureDate, 1, 10) AS DATE) AS inbound_date,
       try_cast(substr(q.q.QuoteDateTime, 1, 10) AS DATE) AS quote_date,
       {fold_sql('p1.city')} AS city, {fold_sql('p1.country')} AS country, p1.iata,
       co.name AS carrier_out, ci.name AS carrier_in
FROM q
LEFT JOIN p1 ON p1.request_id = q.request_id AND p1.place_id = q.q.OutboundLeg.DestinationId
LEFT JOIN c1 co ON co.request_id = q.request_id AND co.carrier_id = q.q.OutboundLeg.CarrierIds[1]
LEFT JOIN c1 ci ON ci.request_id = q.request_id AND ci.carrier_id = q.q.InboundLeg.CarrierIds[1]
"""


INGEST_TIDY_QUOTES_SQL = _ingest_sql()


def merge_landings(table: DataFrame, responses: DataFrame) -> DataFrame:
    """``table`` with every request's rows taken from its latest usable landing.

    Beside the quotes and their ``source``, each row keeps the attempt and
    fetch time of its landing, and a landing without quotes keeps one row with
    ``is_quote`` false.  A landing that is merged late but was fetched earlier
    therefore never replaces newer rows, and merging the same landings again
    changes nothing.  Rows that never had a landing are older than any.
    """
    never_landed = {"source": F.lit("archive"), "outcome": F.lit("ok"), "is_quote": F.lit(True),
                    "attempt": F.lit(None).cast("int"), "fetched_at": F.lit(None).cast("timestamp_ntz")}
    table = table.withColumns({name: value for name, value in never_landed.items() if name not in table.columns})
    columns = [*TIDY_COLUMNS, *never_landed]
    landed = decode_landings(responses).withColumn("source", F.lit("landed"))
    return latest_of_each_request(table.select(*columns).unionByName(landed.select(*columns))).distinct()


def merged_quotes(table: DataFrame) -> DataFrame:
    """The quotes of a merged table with their ``source``."""
    return table.where("is_quote").select(*TIDY_COLUMNS, "source")


def upsert_quotes(archive: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge current landings into an archived tidy table, request by request.

    Every request with a usable landing takes its landed rows (source
    ``landed``), even when that landing holds no quotes; the archive keeps the
    other requests (source ``archive``).
    """
    return merged_quotes(merge_landings(archive, responses))


def upsert_table(table_dir: str, archive: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert into the versioned table at ``table_dir`` and switch readers to the new version.

    The base is the table's current version when it has one, else ``archive``.
    The new version becomes visible only once completely written.
    """
    base = read_current(responses.sparkSession, table_dir)
    return merged_quotes(write_version(merge_landings(archive if base is None else base, responses), table_dir))


def upsert_tidy_quotes(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge newly landed responses into the archived tidy table, replacing requests with a newer usable landing."""
    table_dir = table_dir or new_path(spark, "tidy_quotes_merged")
    return upsert_table(table_dir, fare_quotes(spark, folder), quote_responses(spark, folder))


UPSERT_TIDY_QUOTES_SQL = f"""
WITH landed AS ({INGEST_TIDY_QUOTES_SQL}),
replaced AS (SELECT DISTINCT request_id FROM (SELECT DISTINCT * FROM quote_responses) WHERE {USABLE_SQL})
SELECT *, 'landed' AS source FROM landed
UNION ALL
SELECT *, 'archive' AS source FROM (SELECT DISTINCT * FROM fare_quotes)
WHERE request_id NOT IN (SELECT request_id FROM replaced)
"""
