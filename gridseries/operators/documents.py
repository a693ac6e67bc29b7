"""Raw API responses: decoding bodies, flattening series and classifying outcomes.

A response body is a JSON document of this shape::

    {"zone", "year", "time_series": [
        {"mkt_psrtype": {"psr_type", "power_system_resources": {"name"}},
         "quantity_measure_unit_name", "registered_resource": {"mrid"},
         "period": [{"start", "resolution", "point": [{"position", "quantity"}]}]}]}

Bodies are parsed once with ``from_json`` against a fixed schema (JSON escapes
are decoded by the parser) and unnested with ``posexplode`` per array level;
the three positions fix source order.  Outcome rules, first match wins:

``UNAVAILABLE``      the platform was unavailable;
``BAD_RESPONSE``     the request was rejected, or an OK body is not a JSON object;
``NO_DATA``          an empty response, or an OK body without series;
``MISSING_COLUMNS``  no points, or a required field absent from every point;
``WRITTEN``          otherwise.

``WRITTEN`` and ``NO_DATA`` mark a unit done (status 1); the others leave it to
be retried.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.functions.codes import decode_production_type
from gridseries.functions.timestamps import parse_period_start, point_timestamp, resolution_minutes
from gridseries.operators.joins import broadcast_if_small

# Series are read as text first: one element that is no object then leaves the others readable.
DOCUMENT_SCHEMA = "zone string, year int, time_series array<string>"
SERIES_SCHEMA = (
    "mkt_psrtype struct<psr_type: string, power_system_resources: struct<name: string>>, "
    "quantity_measure_unit_name string, registered_resource struct<mrid: string>, "
    "period array<struct<start: string, resolution: string, "
    "point: array<struct<position: int, quantity: double>>>>"
)

POSITION_COLUMNS = ["series_pos", "period_pos", "point_pos"]

# Short names of the fields every unit needs at least once, in report order.
REQUIRED_FIELDS = ["production_type", "plant_name", "quantity", "unit", "timestamp"]

DONE_OUTCOMES = ("WRITTEN", "NO_DATA")


def _size0(c: Column) -> Column:
    """Length of an array, 0 for a null array (whatever the legacy size-of-null setting)."""
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def _object_keys(body: Column) -> Column:
    """Keys of a text that is one JSON object and nothing else, null otherwise.

    The parser stops at the end of the first value, so text after it is found by wrapping
    the body: in an array it must be the only element, in an object the only value.
    """
    alone = ((F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
             & (F.json_object_keys(F.concat(F.lit('{"x":'), body, F.lit("}"))) == F.array(F.lit("x"))))
    return F.when(alone, F.json_object_keys(body))


def decode_responses(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """Parse each body into ``doc`` and describe it.

    Adds ``is_object`` (body is a JSON object), ``parsed`` (an object whose
    ``time_series``, if present, is an array), ``empty``, ``n_series``,
    ``n_periods`` and ``n_points``.  ``fetch_state`` is not consulted.
    """
    body = F.col("body")
    outer = F.from_json(body, DOCUMENT_SCHEMA)
    series = F.transform(F.col("_outer.time_series"), lambda s: F.from_json(s, SERIES_SCHEMA))
    doc = F.when(F.col("_keys").isNotNull(), F.struct(
        F.col("_outer.zone").alias("zone"), F.col("_outer.year").alias("year"), series.alias("time_series")))
    # Exploding a list of one keeps the optimizer from parsing again for every later use of a column.
    once = lambda *columns: F.inline(F.array(F.struct(*columns)))
    out = (responses.select("*", once(_object_keys(body).alias("_keys"), outer.alias("_outer")))
           .select("*", once(doc.alias("doc"))))
    is_object = F.col("_keys").isNotNull()
    has_ts_key = F.coalesce(F.array_contains(F.col("_keys"), F.lit("time_series")), F.lit(False))
    ts = F.col("doc.time_series")
    parsed = is_object & (~has_ts_key | ts.isNotNull())
    trimmed = F.trim(body)
    empty = (body.isNull() | (trimmed == F.lit("")) | (trimmed == F.lit("null"))
             | (is_object & ~has_ts_key) | (parsed & (_size0(ts) == 0)))
    periods = F.transform(ts, lambda s: _size0(s["period"]))
    out = out.select(
        *[c for c in responses.columns if c != "body" or keep_body],
        "doc",
        is_object.alias("is_object"),
        parsed.alias("parsed"),
        F.coalesce(empty, F.lit(False)).alias("empty"),
        F.when(parsed, _size0(ts)).otherwise(F.lit(0)).cast("int").alias("n_series"),
        F.when(parsed, F.coalesce(F.aggregate(periods, F.lit(0), lambda a, x: a + x), F.lit(0)))
        .otherwise(F.lit(0)).cast("int").alias("n_periods"),
        F.when(parsed, point_count("doc")).otherwise(F.lit(0)).cast("long").alias("n_points"),
    )
    return out


def flatten_series(decoded: DataFrame, carry: tuple[str, ...] = ("response_id", "zone", "year")) -> DataFrame:
    """One row per point of every parsed body, with raw series and period attributes.

    Series without periods and periods without points give no row.
    """
    series = decoded.where(F.col("is_object")).select(
        *carry, F.posexplode(F.col("doc.time_series")).alias("series_pos", "s"))
    periods = series.select(
        *carry, "series_pos",
        F.col("s.mkt_psrtype.psr_type").alias("psr_type"),
        F.col("s.mkt_psrtype.power_system_resources.name").alias("plant_name"),
        F.col("s.registered_resource.mrid").alias("mrid"),
        F.col("s.quantity_measure_unit_name").alias("unit"),
        F.posexplode(F.col("s.period")).alias("period_pos", "p"))
    points = periods.select(
        *carry, "series_pos", "period_pos", "psr_type", "plant_name", "mrid", "unit",
        F.col("p.start").alias("start"), F.col("p.resolution").alias("resolution"),
        F.posexplode(F.col("p.point")).alias("point_pos", "pt"))
    return points.select(
        *carry, F.col("series_pos").cast("int").alias("series_pos"),
        F.col("period_pos").cast("int").alias("period_pos"),
        F.col("point_pos").cast("int").alias("point_pos"),
        "psr_type", "plant_name", "mrid", "unit", "start", "resolution",
        F.col("pt.position").alias("position"), F.col("pt.quantity").alias("quantity"))


def derive_timestamps(points: DataFrame) -> DataFrame:
    """Add ``timestamp`` = start + (position - 1) * resolution, null when underivable."""
    return points.withColumn("timestamp", point_timestamp("start", "resolution", "position"))


def response_points(responses: DataFrame) -> DataFrame:
    """Decoded, flattened and timestamped points of OK responses."""
    decoded = decode_responses(responses.where(F.col("fetch_state") == F.lit("OK")))
    return derive_timestamps(flatten_series(decoded))


def _points_of(s: Column) -> Column:
    """Number of points of one series."""
    return F.aggregate(F.transform(s["period"], lambda p: _size0(p["point"])), F.lit(0),
                       lambda a, x: a + x)


def point_count(doc: str = "doc") -> Column:
    """Number of points of a body."""
    return F.coalesce(F.aggregate(F.col(f"{doc}.time_series"), F.lit(0).cast("long"),
                                  lambda n, s: n + F.coalesce(_points_of(s), F.lit(0)).cast("long")), F.lit(0))


def _any_series(ts: Column, pred) -> Column:
    """Some series that has points satisfies ``pred`` (false for a missing array)."""
    return F.coalesce(F.exists(ts, lambda s: (F.coalesce(_points_of(s), F.lit(0)) > 0) & pred(s)),
                      F.lit(False))


def field_presence(doc: str = "doc") -> dict[str, Column]:
    """Per body, whether each required field is non-null in at least one of its
    points, computed on the parsed document itself (no unnesting, no shuffle)."""
    ts = F.col(f"{doc}.time_series")

    def any_point(s, pred):
        return F.exists(s["period"], lambda p: F.exists(p["point"], lambda pt: pred(p, pt)))

    return {
        "production_type": _any_series(ts, lambda s: s["mkt_psrtype"]["psr_type"].isNotNull()),
        "plant_name": _any_series(
            ts, lambda s: s["mkt_psrtype"]["power_system_resources"]["name"].isNotNull()),
        "quantity": _any_series(ts, lambda s: F.coalesce(
            any_point(s, lambda p, pt: pt["quantity"].isNotNull()), F.lit(False))),
        "unit": _any_series(ts, lambda s: s["quantity_measure_unit_name"].isNotNull()),
        "timestamp": _any_series(ts, lambda s: F.coalesce(any_point(
            s, lambda p, pt: point_timestamp(p["start"], p["resolution"], pt["position"]).isNotNull()),
            F.lit(False))),
    }


def mapped_point_count(doc: str = "doc", codes: dict[str, str] | None = None) -> Column:
    """Points of a body whose series code decodes: its generation rows when it is written."""
    ts = F.col(f"{doc}.time_series")
    per_series = F.transform(ts, lambda s: F.when(
        decode_production_type(s["mkt_psrtype"]["psr_type"], codes).isNotNull(),
        F.coalesce(_points_of(s), F.lit(0))).otherwise(F.lit(0)))
    return F.coalesce(F.aggregate(per_series, F.lit(0).cast("long"), lambda a, x: a + x.cast("long")),
                      F.lit(0).cast("long"))


def outcome_column(state: Column, is_object: Column, n_series: Column, n_points: Column,
                   presence: dict[str, Column]) -> Column:
    """The ordered outcome rules (see module docstring)."""
    ok = state == F.lit("OK")
    all_fields = reduce(lambda a, b: a & b, [presence[f] for f in REQUIRED_FIELDS])
    return (F.when(state == F.lit("UNAVAILABLE"), F.lit("UNAVAILABLE"))
            .when((state == F.lit("REJECTED")) | (ok & ~is_object), F.lit("BAD_RESPONSE"))
            .when((state == F.lit("EMPTY")) | (ok & (n_series == 0)), F.lit("NO_DATA"))
            .when(~ok | (n_points == 0), F.lit("MISSING_COLUMNS"))
            .when(~all_fields, F.lit("MISSING_COLUMNS"))
            .otherwise(F.lit("WRITTEN")))


def classify_outcomes(responses: DataFrame, codes: dict[str, str] | None = None) -> DataFrame:
    """Outcome, status, retry flag and generation row count of every fetch attempt.

    Row-level: every figure comes from the parsed body with higher-order
    functions, so classification needs no shuffle and also runs on streams.
    ``n_rows`` is the number of generation rows a ``WRITTEN`` body yields
    (null otherwise).
    """
    decoded = decode_responses(responses)
    presence = field_presence()
    outcome = outcome_column(F.col("fetch_state"), F.col("is_object"), F.col("n_series"),
                             F.col("n_points"), presence)
    status = F.when(F.col("outcome").isin(*DONE_OUTCOMES), F.lit(1)).otherwise(F.lit(0))
    return (decoded.withColumn("outcome", outcome)
            .withColumn("status", status.cast("int"))
            .withColumn("retry", F.col("status") == 0)
            .withColumn("n_rows", F.when(F.col("outcome") == F.lit("WRITTEN"),
                                         mapped_point_count("doc", codes)))
            .drop("doc"))


def _body_points(ts: Column) -> Column:
    """All points of a body as one array, in body order, with their series' and period's fields.

    Each period start is parsed once; missing arrays count as empty.
    """
    def with_times(p):
        return F.struct(parse_period_start(p["start"]).alias("start"), p["resolution"].alias("resolution"),
                        resolution_minutes(p["resolution"]).cast("long").alias("minutes"),
                        p["point"].alias("point"))

    def points(s, p):
        return F.transform(p["point"], lambda pt: F.struct(
            s["mkt_psrtype"]["psr_type"].alias("production_type"),
            s["mkt_psrtype"]["power_system_resources"]["name"].alias("plant_name"),
            pt["quantity"].alias("quantity"), s["quantity_measure_unit_name"].alias("unit"),
            F.timestamp_add("MINUTE", p["minutes"] * (pt["position"].cast("long") - 1), p["start"]).alias("timestamp"),
            s["registered_resource"]["mrid"].alias("mrid"), p["resolution"].alias("resolution")))

    def joined(arrays):
        return F.flatten(F.filter(arrays, lambda a: a.isNotNull()))

    return joined(F.transform(ts, lambda s: joined(F.transform(
        F.transform(s["period"], with_times), lambda p: points(s, p)))))


def normalize_responses(responses: DataFrame, codes: dict[str, str] | None = None,
                        extra: tuple[str, ...] = ()) -> DataFrame:
    """Generation rows of each given OK response, treating every response as its own unit.

    Points are numbered from 0 in body order (series, period, point) before
    unmapped codes are dropped; a response whose points all lack a required
    field, or that has no points, gives no rows.  ``extra`` may name ``mrid`` and
    ``resolution``.  A body is one row: its points are laid out as one array whose
    positions are the row numbers, so each body is parsed once, in linear time, and
    nothing is shuffled.
    """
    return normalize_documents(decode_responses(responses.where(F.col("fetch_state") == F.lit("OK"))), codes, extra)


def normalize_documents(decoded: DataFrame, codes: dict[str, str] | None = None,
                        extra: tuple[str, ...] = ()) -> DataFrame:
    """``normalize_responses`` for bodies that are decoded already (``doc``, ``is_object``, ``n_points``)."""
    presence = field_presence()
    passes = reduce(lambda a, b: a & b, [presence[f] for f in REQUIRED_FIELDS],
                    F.col("is_object") & (F.col("n_points") > 0))
    points = decoded.where(passes).select(
        "zone", "year", "response_id", F.posexplode(_body_points(F.col("doc.time_series"))).alias("_pos", "_pt"))
    rows = points.select(
        "zone", "year", "response_id", F.col("_pos").cast("long").alias("row_index"),
        decode_production_type(F.col("_pt.production_type"), codes).alias("production_type"),
        *[F.col(f"_pt.{c}").alias(c) for c in ("plant_name", "quantity", "unit", "timestamp", *extra)])
    return rows.where(F.col("production_type").isNotNull())


def latest_per_unit(responses: DataFrame, unit: tuple[str, ...] = ("zone", "year")) -> DataFrame:
    """Per unit the response with the latest ``fetched_at`` (ties: highest id), plus
    ``n_fetches``.  A hash aggregate picks the id over light columns only, then
    the measured, small choice is broadcast to keep the wide rows (bodies) from
    being shuffled; landing order never matters and no unit is sorted in one task."""
    chosen = responses.groupBy(*unit).agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"),
        F.count(F.lit(1)).alias("n_fetches"))
    return responses.join(broadcast_if_small(chosen), [*unit, "response_id"], "inner")


def normalize_response_bodies(responses: DataFrame, codes: dict[str, str] | None = None,
                              extra: tuple[str, ...] = ()) -> DataFrame:
    """Generation rows from the newest OK response of each unit, with ``extra`` as in ``normalize_responses``."""
    ok = responses.where(F.col("fetch_state") == F.lit("OK"))
    newest = latest_per_unit(ok).drop("n_fetches")
    return normalize_responses(newest, codes, extra)


def quarantine_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be used: rejected, unavailable, or a body that is not an object."""
    state = F.col("fetch_state")
    is_object = _object_keys(F.col("body")).isNotNull()
    reason = (F.when(state == F.lit("REJECTED"), F.lit("rejected"))
              .when(state == F.lit("UNAVAILABLE"), F.lit("unavailable"))
              .when((state == F.lit("OK")) & ~is_object, F.lit("corrupt")))
    return (responses.select("response_id", "zone", "year", reason.alias("reason"), "body")
            .where(F.col("reason").isNotNull()))


def body_unit_mismatch(responses: DataFrame) -> DataFrame:
    """OK responses whose body names another zone or year than the unit it was filed under.

    ``body_zone``/``body_year`` are the top-level keys when they are a JSON
    string and integer; absent keys or other JSON types give null (and count
    as a mismatch).
    """
    v = F.try_parse_json("body")
    zone_v = F.variant_get(v, "$.zone", "variant")
    year_v = F.variant_get(v, "$.year", "variant")
    body_zone = F.when(F.schema_of_variant(zone_v) == F.lit("STRING"),
                       F.variant_get(v, "$.zone", "string"))
    body_year = F.when(F.schema_of_variant(year_v).isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                       F.try_variant_get(v, "$.year", "int"))
    ok = responses.where((F.col("fetch_state") == F.lit("OK")) & _object_keys(F.col("body")).isNotNull())
    out = ok.select("response_id", "zone", "year", body_zone.alias("body_zone"),
                    body_year.alias("body_year"))
    differs = (~F.col("body_zone").eqNullSafe(F.col("zone"))) | (~F.col("body_year").eqNullSafe(F.col("year")))
    return out.where(differs)


def series_position_gaps(points: DataFrame) -> DataFrame:
    """Periods whose point positions do not start at 1, skip numbers or repeat."""
    agg = (points.where(F.col("position").isNotNull())
           .groupBy("response_id", "series_pos", "period_pos")
           .agg(F.count(F.lit(1)).alias("n_points"), F.min("position").alias("min_pos"),
                F.max("position").alias("max_pos"), F.count_distinct("position").alias("n_distinct")))
    span = F.col("max_pos") - F.col("min_pos") + 1
    bad = ((F.col("min_pos") != 1) | (F.col("n_distinct") < span)
           | (F.col("n_distinct") < F.col("n_points")))
    return agg.where(bad)
