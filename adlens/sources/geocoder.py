"""Reverse-geocoder answers stored as JSON text.

Answers are irregular: arrays mix objects with other values, ``status`` is a
string or a number, and some bodies are truncated or HTML. Each body is
parsed once into a VARIANT, which keeps every value's JSON type, so the
rules below can tell a string ``name`` from a number and an object element
from an array element without a schema that would null the whole array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON text that is one object ends with '}' (JSON white space may follow).
_ENDS_AS_OBJECT = r"\}[ \t\n\r]*\z"
_NONZERO_INTEGER = r"^[+-]?0*[1-9][0-9]*\z"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_LOCATION = rf"^{_NUMBER},{_NUMBER}\z"

# Follows a body to show that the parser read all of it.
_LAST = 7_342_190_586


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def parsed(responses: DataFrame) -> DataFrame:
    """Add ``doc``, the body as a VARIANT (null when it is not one valid JSON value).

    The parser stops after the first value. The body is therefore read as the
    first element of an array whose second is a known number: text after the
    value breaks the array or hides the number. Objects that repeat a member
    name are not valid.
    """
    body = F.col("body")
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f",{_LAST}]")))
    whole = F.try_variant_get(pair, "$[1]", "long") == _LAST
    doc = F.when(body.rlike(_ENDS_AS_OBJECT) & whole, F.variant_get(pair, "$[0]", "variant"))
    return responses.withColumn("doc", doc)


def is_accepted(doc: Column) -> Column:
    """A JSON object with a non-zero integer status and a non-empty regeocode object.

    The status may be a JSON number or a string holding an optionally signed
    integer; read as text, booleans, fractions and objects fail the pattern.
    """
    status = F.try_variant_get(doc, "$.status", "string")
    regeocode = F.try_variant_get(doc, "$.regeocode", "map<string,variant>")
    return F.coalesce(status.rlike(_NONZERO_INTEGER) & (F.size(regeocode) > 0), F.lit(False))


def accepted_answers(responses: DataFrame) -> DataFrame:
    """Answers that succeeded and carry a non-empty ``regeocode``; with ``doc``."""
    return parsed(responses).where(is_accepted(F.col("doc")))


def business_area_names(doc: Column) -> Column:
    """Names of the business areas, in order; non-object elements and
    objects without a non-empty string ``name`` give nothing."""
    areas = F.try_variant_get(doc, "$.regeocode.addressComponent.businessAreas", "array<variant>")
    names = F.transform(
        F.coalesce(areas, F.array().cast("array<variant>")),
        lambda e: F.when(_is_string(F.variant_get(e, "$.name", "variant")),
                         F.variant_get(e, "$.name", "string")))
    return F.filter(names, lambda n: n.isNotNull() & (n != ""))


def business_area_places(doc: Column) -> Column:
    """(area, lon, lat) of each business area that has a name and a readable location.

    A location is a string of two plain decimal numbers, longitude first, within
    180 and 90 degrees.
    """
    areas = F.try_variant_get(doc, "$.regeocode.addressComponent.businessAreas", "array<variant>")

    def place(e: Column) -> Column:
        name, spot = F.variant_get(e, "$.name", "variant"), F.variant_get(e, "$.location", "variant")
        text = F.when(_is_string(spot), F.variant_get(e, "$.location", "string"))
        parts = F.split(F.when(text.rlike(_LOCATION), text), ",")
        return F.struct(F.when(_is_string(name), F.variant_get(e, "$.name", "string")).alias("area"),
                        parts[0].cast("double").alias("lon"), parts[1].cast("double").alias("lat"))

    return F.filter(F.transform(F.coalesce(areas, F.array().cast("array<variant>")), place),
                    lambda p: (p["area"] != "") & p["lon"].between(-180, 180) & p["lat"].between(-90, 90))


def pois(doc: Column) -> Column:
    """The POI objects of an answer (other elements are skipped)."""
    items = F.try_variant_get(doc, "$.regeocode.pois", "array<variant>")
    return F.filter(F.coalesce(items, F.array().cast("array<variant>")), _is_object)


def poi_business_area(poi: Column, body: Column, place: Column) -> Column:
    """The business area of the POI at ``place``: a string as is, other JSON as compact text.

    A VARIANT sorts the members of an object, so that text comes from the ``body``.
    """
    ba = F.variant_get(poi, "$.businessarea", "variant")
    path = F.concat(F.lit("$.regeocode.pois["), place.cast("string"), F.lit("].businessarea"))
    return (F.when(ba.isNull(), F.lit(None).cast("string"))
            .when(_is_string(ba), F.variant_get(ba, "$", "string"))
            .otherwise(F.coalesce(F.call_function("get_json_object", body, path), F.to_json(ba))))


def poi_type(poi: Column) -> Column:
    """The POI's type text, or null when missing or not a string."""
    t = F.variant_get(poi, "$.type", "variant")
    return F.when(_is_string(t), F.variant_get(t, "$", "string"))


def business_area_poi_counts(answers: DataFrame) -> DataFrame:
    """(businessarea, cnt): POIs per business area over parsed answers, largest
    first; POIs whose area is exactly '[]' are left out, a missing area is null."""
    items = F.try_variant_get("doc", "$.regeocode.pois", "array<variant>")
    keys = (answers.select("body", F.posexplode(items).alias("place", "poi")).where(_is_object(F.col("poi")))
            .select(poi_business_area(F.col("poi"), F.col("body"), F.col("place")).alias("businessarea")))
    counts = (keys.where(~F.col("businessarea").eqNullSafe("[]"))
              .groupBy("businessarea").agg(F.count(F.lit(1)).alias("cnt")))
    return counts.orderBy(F.desc("cnt"), F.asc_nulls_last("businessarea"))


# Prefix of a POI type count key: 'type' and a full-width colon (U+FF1A).
POI_TYPE_PREFIX = "type："


def type_part_counts(answers: DataFrame) -> DataFrame:
    """(type, cnt): each non-empty ';'-separated part of a POI's type, keyed as
    'type：' + part, counted over parsed answers, largest first."""
    types = answers.select(F.explode(pois(F.col("doc"))).alias("poi")).select(
        poi_type(F.col("poi")).alias("t"))
    parts = (types.where(F.col("t").isNotNull() & (F.col("t") != ""))
             .select(F.explode(F.split("t", ";", -1)).alias("part"))
             .where(F.col("part") != ""))
    counts = (parts.groupBy(F.concat(F.lit(POI_TYPE_PREFIX), "part").alias("type"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    return counts.orderBy(F.desc("cnt"), F.asc("type"))
