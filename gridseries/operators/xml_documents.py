"""Responses that arrive as XML documents.

The fields are those of a JSON body; each is an element, and a list repeats its element::

    <response>
      <time_series>
        <mkt_psrtype><psr_type/><power_system_resources><name/></power_system_resources></mkt_psrtype>
        <quantity_measure_unit_name/> <registered_resource><mrid/></registered_resource>
        <period><start/><resolution/> <point><position/><quantity/></point> ... </period> ...
      </time_series> ...
    </response>

The root may have any name.  Text is taken exactly, edge spaces included: an empty element is empty
text, an absent one null.  A body counts only if it is one well-formed document and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.operators import documents

# Numbers are read as text first, so that one unreadable number is null and spoils nothing else.
XML_SCHEMA = (
    "time_series array<struct<mkt_psrtype: struct<psr_type: string, power_system_resources: struct<name: string>>, "
    "quantity_measure_unit_name: string, registered_resource: struct<mrid: string>, "
    "period: array<struct<start: string, resolution: string, "
    "point: array<struct<position: string, quantity: string>>>>>>")

_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def is_xml_document(body: Column | str) -> Column:
    """True if a text is one well-formed XML document.

    The parser stops at the end of the first element.  Inside another element, what follows shows up
    as a second child or as text.
    """
    text = F.regexp_replace(F.col(body) if isinstance(body, str) else body, r"^\s*<\?xml\s[^>]*\?>", "")
    read = F.from_xml(F.concat(F.lit("<all>"), text, F.lit("</all>")), "root array<string>, beside string, damaged string",
                      _OPTIONS | {"wildcardColName": "root", "valueTag": "beside", "columnNameOfCorruptRecord": "damaged"})
    alone = (F.size(read["root"]) == 1) & (F.trim(F.coalesce(read["beside"], F.lit(""))) == "")
    return F.coalesce(alone & read["damaged"].isNull(), F.lit(False))


def _typed(series: Column) -> Column:
    """One series with its numbers as numbers."""
    def point(p):
        return F.struct(F.trim(p["position"]).try_cast("int").alias("position"),
                        F.trim(p["quantity"]).try_cast("double").alias("quantity"))

    def period(p):
        return F.struct(p["start"].alias("start"), p["resolution"].alias("resolution"),
                        F.transform(p["point"], point).alias("point"))

    fields = ("mkt_psrtype", "quantity_measure_unit_name", "registered_resource")
    return F.struct(*[series[f].alias(f) for f in fields], F.transform(series["period"], period).alias("period"))


def decode_xml_responses(responses: DataFrame) -> DataFrame:
    """Parse each body into ``doc``, with ``is_object`` (it is a document that holds series) and ``n_points``.

    The result is like that of the JSON decoder, so the steps after it are the same.
    """
    body = F.col("body")
    series = F.from_xml(F.when(is_xml_document(body), body), XML_SCHEMA, _OPTIONS)["time_series"]
    rest = [c for c in responses.columns if c != "body"]
    # Exploding a list of one keeps the optimizer from parsing again for every later use of ``doc``.
    parsed = responses.select(*rest, F.explode(F.array(F.struct(series.alias("time_series")))).alias("doc"))
    decoded = parsed.withColumn("doc", F.explode(F.array(F.struct(F.transform("doc.time_series", _typed).alias("time_series")))))
    return decoded.select("*", F.col("doc.time_series").isNotNull().alias("is_object"),
                          documents.point_count("doc").alias("n_points"))


def normalize_xml_responses(responses: DataFrame, codes: dict[str, str] | None = None) -> DataFrame:
    """Generation rows from the newest OK response of each unit, whose body is XML.

    A unit whose newest body is no XML document, or has no series, gives no rows and affects no other.
    """
    ok = responses.where(F.col("fetch_state") == F.lit("OK"))
    return documents.normalize_documents(decode_xml_responses(documents.latest_per_unit(ok)), codes)
