"""Airline identity resolution: codes and names that occur together form one identity.

A renamed carrier keeps its code, so old and new names meet through the code; a code-less
spelling of a name meets its coded rows through the name. The identity of a (code, name) pair is
the connected component of the bipartite graph of codes and names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import normalize, period_month, period_year, safe_divide
from tarmac.operators.aggregates import sum_excluding
from tarmac.operators.graph import connected_components
from tarmac.plans.base import is_activity
from tarmac.plans import sqltext
from tarmac.plans.warehouse import airline_pairs
from tarmac.sources import feeds
from tarmac.sources.store import staged

# Node names: codes sort before names, so a component's smallest node is its smallest code when
# it has one, else its smallest name.
_CODE, _NAME = "0", "1"


def airline_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct (code, name) pair with its identity: the connected group of codes and names it belongs to."""
    pairs = (airline_pairs(feeds.passengers(spark, source_dir)).unionByName(airline_pairs(feeds.landings(spark, source_dir)))
             .select(F.nullif(F.col("code"), F.lit("")).alias("airline_code"), F.col("name").alias("airline_name"))
             .where(F.col("airline_name").isNotNull()).distinct())
    pairs = staged(pairs, "airline_pairs")
    edges = pairs.select(F.concat(F.lit(_NAME), "airline_name").alias("src"),
                         F.coalesce(F.concat(F.lit(_CODE), "airline_code"),
                                    F.concat(F.lit(_NAME), "airline_name")).alias("dst"))
    comp = connected_components(edges)
    names = comp.where(F.col("node").startswith(_NAME))
    sizes = names.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_names"))
    named = names.join(sizes, "component").select(F.expr("substring(node, 2)").alias("airline_name"),
                                                  F.expr("substring(component, 2)").alias("component_id"),
                                                  "component_names")
    return pairs.join(named, "airline_name").select("airline_code", "airline_name", "component_id", "component_names")


# Reference SQL (DuckDB): the same components by a recursive walk over the pair graph.
_IDENTITY_CTES = f"""RECURSIVE
pairs AS (
  SELECT DISTINCT nullif(code, '') AS airline_code, name AS airline_name FROM (
    SELECT {sqltext.n('operating_airline_iata_code')} AS code, {sqltext.n('operating_airline')} AS name FROM passenger_stats
    UNION ALL SELECT {sqltext.n('published_airline_iata_code')}, {sqltext.n('published_airline')} FROM passenger_stats
    UNION ALL SELECT {sqltext.n('operating_airline_iata_code')}, {sqltext.n('operating_airline')} FROM landing_stats
    UNION ALL SELECT {sqltext.n('published_airline_iata_code')}, {sqltext.n('published_airline')} FROM landing_stats)
  WHERE name IS NOT NULL),
e AS (SELECT '1' || airline_name AS a, coalesce('0' || airline_code, '1' || airline_name) AS b FROM pairs),
ud AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, other) USING KEY (node, other) AS (
  SELECT a, a FROM ud UNION SELECT a, b FROM ud
  UNION SELECT r.node, ud.b FROM reach r JOIN ud ON ud.a = r.other),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node),
names AS (SELECT node, component FROM comp WHERE starts_with(node, '1')),
sizes AS (SELECT component, count(*)::BIGINT AS component_names FROM names GROUP BY component),
ident AS (SELECT p.airline_code, p.airline_name, substr(n.component, 2) AS component_id, s.component_names
          FROM pairs p JOIN names n ON n.node = '1' || p.airline_name JOIN sizes s ON s.component = n.component)"""

AIRLINE_IDENTITY_COMPONENTS_SQL = f"WITH {_IDENTITY_CTES} SELECT * FROM ident"


def airline_identity_kpi_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly non-transit passengers per landing per resolved airline identity.

    Rows are first summed on their raw operating carrier, then mapped to an identity through the
    (code, name) pairs; renamed carriers and
    code-less spellings of one carrier form one series. Rows without an operating name are left out.
    """
    pairs = staged(airline_identity_components(spark, source_dir), "airline_identities").select(
        F.col("airline_code").alias("__c"), F.col("airline_name").alias("__n"), "component_id")

    def side(df: DataFrame, extra: list[str], measure) -> DataFrame:
        pre = df.groupBy("activity_period", "operating_airline_iata_code", "operating_airline", *extra).agg(
            measure.alias("m"))
        keyed = pre.select(F.col("activity_period").cast("long").alias("date_id"),
                           F.nullif(normalize("operating_airline_iata_code"), F.lit("")).alias("code"),
                           normalize("operating_airline").alias("name"), *extra, "m")
        p = pairs
        cond = keyed["code"].eqNullSafe(p["__c"]) & (keyed["name"] == p["__n"])
        return keyed.join(p, cond, "inner")

    pax = side(feeds.passengers(spark, source_dir), ["activity_type_code"], F.sum("passenger_count"))
    p = pax.groupBy("date_id", "component_id").agg(
        sum_excluding(F.col("m"), is_activity("THRU / TRANSIT")).cast("long").alias("passengers_excl_transit"))
    land = side(feeds.landings(spark, source_dir), [], F.sum("landing_count"))
    lnd = land.groupBy("date_id", "component_id").agg(F.sum("m").cast("long").alias("landings"))
    both = p.join(lnd, ["date_id", "component_id"], "inner")
    return both.select(period_year("date_id").alias("year"), period_month("date_id").alias("month"), "date_id",
                       "component_id", "passengers_excl_transit", "landings",
                       safe_divide("passengers_excl_transit", "landings").alias("passengers_per_landing"))


AIRLINE_IDENTITY_KPI_TREND_SQL = f"""WITH {_IDENTITY_CTES},
px AS (SELECT activity_period::BIGINT AS date_id, nullif({sqltext.n('operating_airline_iata_code')}, '') AS c,
              {sqltext.n('operating_airline')} AS nm,
              CASE WHEN {sqltext.transit('activity_type_code')} THEN 0 ELSE passenger_count END AS pe
       FROM passenger_stats),
lx AS (SELECT activity_period::BIGINT AS date_id, nullif({sqltext.n('operating_airline_iata_code')}, '') AS c,
              {sqltext.n('operating_airline')} AS nm, landing_count FROM landing_stats),
p AS (SELECT px.date_id, i.component_id, sum(px.pe)::BIGINT AS passengers_excl_transit FROM px
      JOIN ident i ON i.airline_code IS NOT DISTINCT FROM px.c AND i.airline_name = px.nm GROUP BY 1, 2),
l AS (SELECT lx.date_id, i.component_id, sum(lx.landing_count)::BIGINT AS landings FROM lx
      JOIN ident i ON i.airline_code IS NOT DISTINCT FROM lx.c AND i.airline_name = lx.nm GROUP BY 1, 2)
SELECT (p.date_id // 100)::BIGINT AS year, (p.date_id % 100)::BIGINT AS month, p.date_id, p.component_id,
       p.passengers_excl_transit, l.landings,
       {sqltext.div('p.passengers_excl_transit', 'l.landings')} AS passengers_per_landing
FROM p JOIN l USING (date_id, component_id)"""
