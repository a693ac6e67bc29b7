"""Responses whose fields are not known beforehand.

A record is a point of a response.  It carries its own fields and those of the period, series and
document around it, under names like ``time_series.period.point.quantity``.  Bodies are read as
variants, so a field that nobody expected is found like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.operators import documents

UNIT = ["zone", "year"]
# Lists around the points, from the outside in.  Any other list is one value.
LISTS = ["time_series", "period", "point"]
REQUIRED = ["time_series.mkt_psrtype.psr_type", "time_series.mkt_psrtype.power_system_resources.name",
            "time_series.quantity_measure_unit_name", "time_series.period.point.quantity"]
TYPES = {"array": r"^ARRAY", "boolean": r"^BOOLEAN", "string": r"^STRING"}


def _list(value: Column, name: str) -> Column:
    """The entries of a list within an object, none if it is no list."""
    return F.coalesce(F.try_variant_get(value, f"$.{name}", "array<variant>"), F.array().cast("array<variant>"))


def _fields(value: Column) -> Column:
    """An object's fields by name; none for any other value."""
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), F.try_variant_get(value, "$", "map<string,variant>"))


def record_levels(responses: DataFrame) -> DataFrame:
    """``level`` (0 document, 1 series, 2 period, 3 point), ``place`` in the body, ``value`` and the number of
    ``records`` within it, from the newest OK response of each unit."""
    newest = documents.latest_per_unit(responses.where("fetch_state = 'OK'"))
    decoded = documents.decode_responses(newest, keep_body=True).where("is_object and doc.time_series is not null")
    body = decoded.select(*UNIT, F.explode(F.array(F.try_parse_json("body"))).alias("value"))
    # Each level is a list of (place, value, records); points are counted from the inside out.
    series = body.select(*UNIT, "value", F.posexplode_outer(_list(F.col("value"), LISTS[0])).alias("s", "series"))
    periods = series.select(*UNIT, "s", F.posexplode(_list(F.col("series"), LISTS[1])).alias("p", "period"))

    def level(rows: DataFrame, number: int, place: Column, value: str, records: Column) -> DataFrame:
        return rows.select(*UNIT, F.lit(number).alias("level"), place.cast("array<int>").alias("place"),
                           F.col(value).alias("value"), records.cast("long").alias("records"))

    points = periods.select(*UNIT, "s", "p", F.posexplode(_list(F.col("period"), LISTS[2])).alias("n", "point"))
    in_period = lambda period: F.size(_list(period, LISTS[2]))
    in_series = lambda one: F.aggregate(_list(one, LISTS[1]), F.lit(0), lambda n, p: n + in_period(p))
    in_body = F.aggregate(_list(F.col("value"), LISTS[0]), F.lit(0), lambda n, s: n + in_series(s))
    return (level(body, 0, F.array(), "value", in_body)
            .union(level(series, 1, F.array("s"), "series", in_series(F.col("series"))))
            .union(level(periods, 2, F.array("s", "p"), "period", in_period(F.col("period"))))
            .union(level(points, 3, F.array("s", "p", "n"), "point", F.lit(1)))).where("records > 0")


def open_fields(levels: DataFrame) -> DataFrame:
    """Every ``field`` with its ``value``; objects within objects are opened until none is left."""
    prefix = F.element_at(F.array(*[F.lit("".join(f"{name}." for name in LISTS[:i])) for i in range(4)]), F.col("level") + 1)
    around = F.element_at(F.array(*map(F.lit, [*LISTS, ""])), F.col("level") + 1)
    rest = [*UNIT, "level", "place", "records"]
    found = levels.select(*rest, prefix.alias("prefix"), around.alias("around"), F.explode(_fields(F.col("value"))).alias("name", "value"))
    found = found.where("name != around or not startswith(schema_of_variant(value), 'ARRAY')").select(
        *rest, F.concat("prefix", "name").alias("field"), "value")
    out = None
    while True:
        found = found.withColumn("is_object", F.schema_of_variant("value").startswith("OBJECT")).checkpoint()
        flat = found.where("not is_object").drop("is_object")
        out = flat if out is None else out.union(flat)
        inner = found.where("is_object")
        if inner.isEmpty():
            return out
        found = inner.select(*rest, "field", F.explode(_fields(F.col("value"))).alias("name", "value")).select(
            *rest, F.concat("field", F.lit("."), "name").alias("field"), "value")


def profile_fields(levels: DataFrame, fields: DataFrame) -> DataFrame:
    """Per unit and field: its records, those that have the field, those where it is null, and the types of
    the others.  The required fields always have a row."""
    kind = F.schema_of_variant("value")
    name = F.lit("number")
    for word, pattern in TYPES.items():
        name = F.when(kind.rlike(pattern), word).otherwise(name)
    null = kind == "VOID"
    counted = fields.groupBy(*UNIT, "field").agg(
        F.sum("records").alias("n_present"), F.sum(F.when(null, F.col("records")).otherwise(0)).alias("n_null"),
        F.sort_array(F.collect_set(F.when(~null, name))).alias("types"))
    units = levels.where("level = 0").select(*UNIT, F.col("records").alias("n_records"))
    expected = units.select(*UNIT, F.explode(F.array(*map(F.lit, REQUIRED))).alias("field"))
    rows = counted.select(*UNIT, "field").union(expected).distinct()
    return (rows.join(units, UNIT).join(counted, [*UNIT, "field"], "left")
            .select(*UNIT, "field", "n_records", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_present", "n_null")],
                    F.coalesce("types", F.array().cast("array<string>")).alias("types")))


def units_to_reject(profile: DataFrame) -> DataFrame:
    """Units in none of whose records a required field is present, with the ``missing`` fields; null counts as present."""
    return (profile.where(F.col("field").isin(REQUIRED) & (F.col("n_present") == 0))
            .groupBy(*UNIT).agg(F.sort_array(F.collect_list("field")).alias("missing")))


def column_names(fields: list[str]) -> dict[str, str]:
    """A column name for each field; fields that differ in case only get a number, as column names ignore case."""
    names, taken = {}, {"zone", "year", "place"}
    for field in sorted(fields):
        name, n = field, 1
        while name.lower() in taken:
            n += 1
            name = f"{field} ({n})"
        taken.add(name.lower())
        names[field] = name
    return names


def record_table(levels: DataFrame, fields: DataFrame, profile: DataFrame) -> DataFrame:
    """All records as one table: unit, ``place`` and a column for every field found.

    A field that is always a number or always a boolean has that type; any other holds text, lists
    as JSON.  Absent and null are both null here; the profile tells them apart.
    """
    kinds = {r.field: r.kinds for r in profile.groupBy("field").agg(
        F.array_distinct(F.flatten(F.collect_set("types"))).alias("kinds")).collect()}
    names = column_names(list(kinds))
    # One row per object with its fields, then each point takes those of the objects around it.
    text = F.when(F.schema_of_variant("value") == "VOID", None).when(
        F.schema_of_variant("value") == "STRING", F.try_variant_get("value", "$", "string")).otherwise(F.to_json("value"))
    held = fields.groupBy(*UNIT, "level", "place").agg(
        F.map_from_entries(F.collect_list(F.struct("field", text.alias("text")))).alias("held"))
    records = levels.where("level = 3").select(*UNIT, "place")
    for level in range(4):
        own = held.where(F.col("level") == level).select(*UNIT, F.col("place").alias("_at"), F.col("held").alias(f"_{level}"))
        records = (records.withColumn("_at", F.slice("place", 1, level)).join(own, [*UNIT, "_at"], "left").drop("_at"))

    def column(field: str) -> Column:
        level = next(i for i in (3, 2, 1, 0) if field.startswith("".join(f"{name}." for name in LISTS[:i])))
        # A name with dots of its own may also belong to an object further out.
        value = F.coalesce(*[F.try_element_at(f"_{i}", F.lit(field)) for i in range(level, -1, -1)])
        typed = {("number",): "double", ("boolean",): "boolean"}.get(tuple(kinds[field]), "string")
        return value.try_cast(typed).alias(names[field])

    return records.select(*UNIT, "place", *[column(field) for field in names])
