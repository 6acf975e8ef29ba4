"""Identity graph jobs: device ids linked by shared events, merged profiles.

Every id of an event is linked to the event's first id, so devices that ever
shared an id fall into one connected component. Unified profiles sum the
tags of all events whose first id lies in a component, and list the
component's member ids at weight 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.geohash import geohash
from adlens.functions.identity import all_ids, is_identified
from adlens.functions.numbers import lenient_decimal
from adlens.operators import geo
from adlens.operators import tags as T
from adlens.operators.graph import component_members as members_of
from adlens.operators.graph import connected_components as components_of
from adlens.operators.joins import broadcast_if_small, join_hubs
from adlens.operators.profiles import profile_maps, sum_tag_weights
from adlens.plans import geo as geo_plans
from adlens.plans.common import dictionary, dictionary_lines, events, stop_word_lines, stop_words
from adlens.plans.profiles import DEFAULT_DAY, keep_profiles, serialized_profiles, store_day
from adlens.session import ensure_checkpoint_dir, fresh_path
from adlens.sources.tables import table_path


def id_events(spark: SparkSession, base: str) -> DataFrame:
    """Identified events with at least one non-blank id, with ``ids`` and ``first_id``."""
    return (events(spark, base).where(is_identified())
            .withColumn("ids", all_ids())
            .where(F.size("ids") > 0)
            .withColumn("first_id", F.col("ids")[0]))


def identity_edges(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (first id, id) pairs over all events, the first with itself included."""
    return (id_events(spark, base)
            .select(F.col("first_id").alias("src"), F.explode("ids").alias("dst"))
            .distinct())


def connected_components(spark: SparkSession, base: str) -> DataFrame:
    """Each device id with its component, named by the component's smallest id.

    The distinct edges are checkpointed once; since every id is the ``dst`` of
    an edge from its event's first id (the first id with itself), they also
    give the vertex set, and the log is scanned once.
    """
    ensure_checkpoint_dir(spark)
    edges = identity_edges(spark, base).checkpoint(eager=True)
    return components_of(edges.select(F.col("dst").alias("id")), edges, all_listed=True)


def component_members(spark: SparkSession, base: str) -> DataFrame:
    return members_of(connected_components(spark, base))


def _unified_rules() -> list:
    return [T.ad_slot_rule(), T.app_rule(), T.keyword_rule(), T.device_os_rule(),
            T.device_network_rule(), T.device_carrier_rule(), T.region_rule()]


def _event_cells(df: DataFrame) -> DataFrame:
    """Add ``geohash``: the event's cell when it lies in the service area, else null."""
    box = geo.SERVICE_AREA
    staged = df.withColumns({"lon_value": lenient_decimal("long"),
                             "lat_value": lenient_decimal("lat")})
    inside = (F.col("lon_value").between(box.min_lon, box.max_lon)
              & F.col("lat_value").between(box.min_lat, box.max_lat))
    cell = geohash("lat_value", "lon_value", geo.CELL_PRECISION)
    return staged.withColumn("geohash", F.when(inside, cell)).drop("lon_value", "lat_value")


def stored_areas(spark: SparkSession, base: str) -> DataFrame:
    """The areas of each cell, stored so that their own size decides how they are joined.

    The geocoder answers they come from are many times larger.
    """
    path = fresh_path(spark, "cell-areas")
    geo_plans.business_area_table(spark, base).write.parquet(path)
    return spark.read.parquet(path)


def tagged_events(spark: SparkSession, base: str) -> DataFrame:
    """Events with ids and all that their tags need: app names and business areas."""
    ev = _event_cells(T.with_app_names(id_events(spark, base), dictionary(spark, base),
                                       dictionary_lines(spark, base)))
    # Events without a cell get a key that no cell has, so they don't pile up in one partition.
    return geo.attach_cell_areas(
        ev.withColumn("geohash", F.coalesce("geohash", F.concat(F.lit("#"), F.col("sessionid")))),
        stored_areas(spark, base))


def with_components(spark: SparkSession, base: str) -> DataFrame:
    """``tagged_events`` with the component that all ids of the event lie in.

    An event is one row here and many once its tags are listed, so labels are
    joined before that.
    """
    labels = connected_components(spark, base).withColumnRenamed("id", "first_id")
    return join_hubs(tagged_events(spark, base), labels, "first_id")


def vertex_rows(ev: DataFrame, stop: DataFrame, *keys: str) -> DataFrame:
    """Vertex rows (keys, id, tag, weight) of ``tagged_events``.

    All kinds of row come from one array per event, so the log is scanned once.
    """
    first = F.col("first_id")
    no_text = F.lit(None).cast("string")
    tag_entries = F.transform(
        F.concat(*_unified_rules(), T.business_area_rule()),
        lambda e: F.struct(first.alias("id"), e["tag"].alias("tag"), e["word"].alias("word"),
                           F.lit(1).cast("long").alias("weight")))
    id_tags = F.transform(F.col("ids"), lambda x: F.struct(
        first.alias("id"), x.alias("tag"), no_text.alias("word"), F.lit(0).cast("long").alias("weight")))
    other_ids = F.transform(F.slice(F.col("ids"), 2, F.size("ids") - 1), lambda x: F.struct(
        x.alias("id"), no_text.alias("tag"), no_text.alias("word"), F.lit(0).cast("long").alias("weight")))
    rows = ev.select(*keys, F.inline(F.concat(tag_entries, id_tags, other_ids)))
    word_ok = F.col("word").isNull() | T.keyword_length_ok(F.col("word"))
    rows = rows.where((F.col("weight") == 0) | (F.col("tag").isNotNull() & word_ok))
    return rows.join(stop, "word", "left_anti").select(*keys, "id", "tag", "weight")


def _stop(spark: SparkSession, base: str) -> DataFrame:
    return broadcast_if_small(stop_words(spark, base), bound=stop_word_lines(spark, base))


def identity_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Vertex rows: the first id carries the event's tags (weight 1) and all the
    event's ids (weight 0); every other id gets one row with a null tag."""
    return vertex_rows(tagged_events(spark, base), _stop(spark, base), "sessionid")


def component_attach(spark: SparkSession, base: str) -> DataFrame:
    """Every identity vertex row with the component of its id."""
    return (vertex_rows(with_components(spark, base), _stop(spark, base), "sessionid", "component")
            .select("sessionid", "id", "component", "tag", "weight"))


def first_id_tag_sums(spark: SparkSession, base: str) -> DataFrame:
    """(first_id, tag, weight) summed over events, business areas included."""
    return sum_tag_weights(T.tag_rows(
        tagged_events(spark, base), ["first_id"], [*_unified_rules(), T.business_area_rule()],
        stop_words(spark, base), stop_word_lines(spark, base)), key="first_id")


def unified_tag_sums(spark: SparkSession, base: str) -> DataFrame:
    """(component, tag, weight): summed tags per component plus member ids at weight 0.

    Every id lies in the component of its events' first id, so the vertex rows
    hold all members. Joined by first id, the events of a device are together, and
    most of its equal tags are summed before they move.
    """
    rows = vertex_rows(with_components(spark, base), _stop(spark, base), "component")
    return sum_tag_weights(rows.where(F.col("tag").isNotNull()), key="component")


def unified_profiles(spark: SparkSession, base: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One profile per identity component: summed tags plus member ids at weight 0."""
    return profile_maps(unified_tag_sums(spark, base), day, key="component")


def kept_unified_profiles(spark: SparkSession, base: str, day: str = DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """``unified_profiles``, written into a new version of the profile store (``out``) as well."""
    return keep_profiles(spark, base, unified_profiles(spark, base, day), day, out)


def unified_profile_store_upsert(spark: SparkSession, base: str, day: str = DEFAULT_DAY,
                                 out: str | None = None, store: str | None = None) -> DataFrame:
    """Store the day's unified profiles in the profile store; return the new store.

    ``store`` defaults to the ``profile_store`` table under ``base``; a missing
    store starts empty.
    """
    summed = unified_tag_sums(spark, base).withColumnRenamed("component", "user_key")
    batch = serialized_profiles(summed, day)
    return store_day(spark, batch, day, store or table_path(base, "profile_store"), out)


# DuckDB statements of the same results (see adlens.plans.duck). Components
# come from a recursive query that spreads every label to all reachable ids.
from adlens.plans import duck as _duck

_FIRST_ID = f"{_duck.ALL_IDS}[1]"
ID_GRAPH_SQL = f"""
idrows AS (SELECT sessionid, {_duck.ALL_IDS} AS ids FROM ad_events WHERE {_duck.IDENTIFIED}),
edges AS (SELECT DISTINCT src, dst FROM (
  SELECT ids[1] AS src, unnest(ids) AS dst FROM idrows WHERE len(ids) > 0)),
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
verts AS (SELECT DISTINCT unnest(ids) AS id FROM idrows),
reach(id, comp) AS (
  SELECT id, id FROM verts
  UNION
  SELECT u.dst, r.comp FROM reach r JOIN und u ON r.id = u.src
),
labels AS (SELECT id, min(comp) AS component FROM reach GROUP BY id)"""

ID_EDGES_SQL = f"WITH {ID_GRAPH_SQL}\nSELECT src, dst FROM edges"
COMPONENT_LABELS_SQL = f"WITH RECURSIVE {ID_GRAPH_SQL}\nSELECT id, component FROM labels"
COMPONENT_MEMBER_LISTS_SQL = (f"WITH RECURSIVE {ID_GRAPH_SQL}\n"
                              "SELECT component, list(id ORDER BY id) AS members, "
                              "count(*)::BIGINT AS size FROM labels GROUP BY component")

_UNIFIED_TAGGERS = ["ad_slot", "app", "keywords", "os", "network", "carrier", "region", "area"]
_AREA_CTES = f"{_duck.ACCEPTED_ANSWERS}, {_duck.LATEST_ANSWERS}, {_duck.CELL_AREAS}"
_VERTEX_TAGS = _duck.tags_sql(
    _UNIFIED_TAGGERS, key=f"struct_pack(s := sessionid, f := {_FIRST_ID})",
    where=f"WHERE ({_duck.IDENTIFIED}) AND len({_duck.ALL_IDS}) > 0", extra_ctes=_AREA_CTES)

IDENTITY_VERTEX_ROWS_SQL = (_VERTEX_TAGS.rstrip() + f""",
{ID_GRAPH_SQL.strip()}
SELECT k.s AS sessionid, k.f AS id, tag, 1::BIGINT AS weight FROM tagged
UNION ALL
SELECT sessionid, ids[1] AS id, unnest(ids) AS tag, 0::BIGINT AS weight FROM idrows WHERE len(ids) > 0
UNION ALL
SELECT sessionid, unnest(ids[2:]) AS id, NULL AS tag, 0::BIGINT AS weight FROM idrows WHERE len(ids) > 1
""").replace("WITH ", "WITH RECURSIVE ", 1)

ATTACHED_COMPONENTS_SQL = (IDENTITY_VERTEX_ROWS_SQL.replace(
    "\nSELECT k.s AS sessionid", ",\nvrows AS (\nSELECT k.s AS sessionid", 1).rstrip()
    + "\n)\nSELECT v.sessionid, v.id, l.component, v.tag, v.weight FROM vrows v JOIN labels l USING (id)")

UNIFIED_TAG_WEIGHTS_SQL = (_VERTEX_TAGS.rstrip() + f""",
{ID_GRAPH_SQL.strip()}
SELECT component, tag, sum(weight)::BIGINT AS weight FROM (
  SELECT l.component, t.tag, 1 AS weight FROM tagged t JOIN labels l ON t.k.f = l.id
  UNION ALL SELECT component, id AS tag, 0 AS weight FROM labels)
GROUP BY 1, 2
""").replace("WITH ", "WITH RECURSIVE ", 1)

UNIFIED_PROFILE_MAPS_SQL = (_VERTEX_TAGS.rstrip() + f""",
{ID_GRAPH_SQL.strip()},
summed AS (
  SELECT component, tag, sum(weight)::BIGINT AS weight FROM (
    SELECT l.component, t.tag, 1 AS weight FROM tagged t JOIN labels l ON t.k.f = l.id
    UNION ALL SELECT component, id AS tag, 0 AS weight FROM labels)
  GROUP BY 1, 2)
SELECT component AS user_key, '{DEFAULT_DAY}' AS day,
  map_from_entries(list({{'k': tag, 'v': weight}})) AS tags
FROM summed GROUP BY component
""").replace("WITH ", "WITH RECURSIVE ", 1)

UNIFIED_PROFILE_STORE_AFTER_UPSERT_SQL = (_VERTEX_TAGS.rstrip() + f""",
{ID_GRAPH_SQL.strip()},
summed AS (
  SELECT component, tag, sum(weight)::BIGINT AS weight FROM (
    SELECT l.component, t.tag, 1 AS weight FROM tagged t JOIN labels l ON t.k.f = l.id
    UNION ALL SELECT component, id AS tag, 0 AS weight FROM labels)
  GROUP BY 1, 2),
batch AS (
  SELECT component AS user_key, '{DEFAULT_DAY}' AS day,
    string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags
  FROM summed GROUP BY component)
SELECT user_key, day, tags FROM profile_store s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.user_key = s.user_key AND b.day = s.day)
UNION ALL SELECT user_key, day, tags FROM batch
""").replace("WITH ", "WITH RECURSIVE ", 1)
