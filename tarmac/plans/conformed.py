"""The conformed warehouse: every raw row counted exactly once.

Text is normalised before anything is deduplicated, airline members are unique on (key, name) and
aircraft with a null version still resolve, so grand totals of the facts equal the raw totals.
Member ids are a deterministic hash of the member's values, so a fact row carries the id of its
member without a lookup join: equal values, nulls included, always give the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import normalize, period_month, period_year, safe_divide, surrogate_key
from tarmac.operators.aggregates import sum_excluding
from tarmac.plans import sqltext
from tarmac.plans.base import is_activity, operating_key, published_key
from tarmac.plans.warehouse import AIRCRAFT_PARTS, raw_groups
from tarmac.sources import feeds
from tarmac.sources.store import TableStore, new_run_dir

_COMMON_ATTRS = ["operating_airline_key", "operating_airline_name", "published_airline_key",
                 "published_airline_name", "geo_summary", "geo_region"]
PASSENGER_ATTRS = _COMMON_ATTRS + ["terminal", "boarding_area", "activity_type_code", "price_category_code"]
LANDING_ATTRS = _COMMON_ATTRS + AIRCRAFT_PARTS

# member tag -> the attribute columns it is unique on
_PASSENGER_MEMBERS = {
    "operating_airline_id": ("dim_airline", ["operating_airline_key", "operating_airline_name"]),
    "published_airline_id": ("dim_airline", ["published_airline_key", "published_airline_name"]),
    "geo_id": ("dim_geo", ["geo_summary", "geo_region"]),
    "terminal_id": ("dim_terminal", ["terminal", "boarding_area"]),
    "activity_id": ("dim_activity", ["activity_type_code"]),
    "price_category_id": ("dim_price_category", ["price_category_code"]),
}
_LANDING_MEMBERS = {
    "operating_airline_id": ("dim_airline", ["operating_airline_key", "operating_airline_name"]),
    "published_airline_id": ("dim_airline", ["published_airline_key", "published_airline_name"]),
    "geo_id": ("dim_geo", ["geo_summary", "geo_region"]),
    "aircraft_id": ("dim_aircraft", AIRCRAFT_PARTS),
}


def _common(df: DataFrame) -> list:
    return [
        F.col("activity_period").cast("long").alias("date_id"),
        operating_key().alias("operating_airline_key"),
        normalize("operating_airline").alias("operating_airline_name"),
        published_key().alias("published_airline_key"),
        normalize("published_airline").alias("published_airline_name"),
        normalize("geo_summary").alias("geo_summary"),
        normalize("geo_region").alias("geo_region"),
    ]


_RAW_COMMON = ["activity_period", "operating_airline_iata_code", "operating_airline", "published_airline_iata_code",
               "published_airline", "geo_summary", "geo_region"]
_PASSENGER_EXTRA = ["terminal", "boarding_area", "activity_type_code", "price_category_code"]


def passenger_grain(pax: DataFrame) -> DataFrame:
    """Conformed passenger fact rows: one per distinct normalised combination, counts summed.

    Rows are first summed on their raw values, then conformed and summed again (see raw_groups).
    """
    pre = raw_groups(pax, _RAW_COMMON + _PASSENGER_EXTRA, ["passenger_count"])
    keys = _common(pre) + [normalize(c).alias(c) for c in _PASSENGER_EXTRA]
    return pre.groupBy(*keys).agg(F.sum("passenger_count").cast("long").alias("passenger_count"))


def landings_grain(land: DataFrame) -> DataFrame:
    """Conformed landings fact rows: one per distinct normalised combination, measures summed."""
    measures = ["landing_count", "total_landed_weight"]
    pre = raw_groups(land, _RAW_COMMON + AIRCRAFT_PARTS, measures)
    keys = _common(pre) + [normalize(c).alias(c) for c in AIRCRAFT_PARTS]
    return pre.groupBy(*keys).agg(F.sum("landing_count").cast("long").alias("landing_count"),
                                  F.sum("total_landed_weight").cast("long").alias("total_landed_weight"))


def _members_of(grain: DataFrame, members: dict) -> dict[str, DataFrame]:
    """Conformed dimensions: distinct value tuples of the fact, one id each (roles share a dimension)."""
    out: dict[str, DataFrame] = {}
    for id_col, (tag, cols) in members.items():
        plain = [c.replace("operating_", "").replace("published_", "") for c in cols]
        part = grain.select(*[F.col(c).alias(p) for c, p in zip(cols, plain)])
        out[tag] = part if tag not in out else out[tag].unionByName(part)
    return {tag: df.distinct().select(surrogate_key(f"conformed_{tag}", *df.columns).alias("member_id"), *df.columns)
            for tag, df in out.items()}


def _with_ids(grain: DataFrame, members: dict, measures: list[str]) -> DataFrame:
    ids = [surrogate_key(f"conformed_{tag}", *cols).alias(id_col) for id_col, (tag, cols) in members.items()]
    return grain.select("date_id", *ids, *measures)


def _attributes(fact: DataFrame, dims: dict[str, DataFrame], members: dict, measures: list[str]) -> DataFrame:
    out = fact
    for id_col, (tag, cols) in members.items():
        d = dims[tag]
        renamed = d.select(F.col("member_id").alias(id_col),
                           *[F.col(p).alias(c) for p, c in zip([x for x in d.columns if x != "member_id"], cols)])
        out = out.join(renamed, id_col, "left")
    attrs = [c for _, (_, cols) in members.items() for c in cols]
    return out.select("date_id", *attrs, *measures)


def build_fact_passenger_conformed(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write conformed dimensions and the conformed passenger fact; return the fact with attributes."""
    store = TableStore(spark, root or new_run_dir(spark, "conformed"))
    grain = store.save(passenger_grain(feeds.passengers(spark, source_dir)), "passenger_grain", "staging")
    dims = {tag: store.save(d, f"conformed_{tag}") for tag, d in _members_of(grain, _PASSENGER_MEMBERS).items()}
    fact = store.save(_with_ids(grain, _PASSENGER_MEMBERS, ["passenger_count"]), "conformed_fact_passenger_monthly")
    store.publish()
    return _attributes(fact, dims, _PASSENGER_MEMBERS, ["passenger_count"])


def build_fact_landings_conformed(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write conformed dimensions and the conformed landings fact; return the fact with attributes."""
    store = TableStore(spark, root or new_run_dir(spark, "conformed"))
    grain = store.save(landings_grain(feeds.landings(spark, source_dir)), "landings_grain", "staging")
    dims = {tag: store.save(d, f"conformed_{tag}") for tag, d in _members_of(grain, _LANDING_MEMBERS).items()}
    measures = ["landing_count", "total_landed_weight"]
    fact = store.save(_with_ids(grain, _LANDING_MEMBERS, measures), "conformed_fact_landings_monthly")
    store.publish()
    return _attributes(fact, dims, _LANDING_MEMBERS, measures)


# ------------------------------------------------------------ conformed KPI

KPI_GRAIN = ["date_id", "operating_airline_key", "geo_summary", "geo_region"]


def kpi_sides(pax: DataFrame, land: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Non-transit passengers and landings per (period, airline key, geo), null airline keys dropped."""
    def keyed(df: DataFrame, extra: list[str], measure: str) -> DataFrame:
        pre = raw_groups(df, ["activity_period", "operating_airline_iata_code", "operating_airline", "geo_summary",
                              "geo_region", *extra], [measure])
        return pre.select(F.col("activity_period").cast("long").alias("date_id"),
                          operating_key().alias("operating_airline_key"),
                          normalize("geo_summary").alias("geo_summary"), normalize("geo_region").alias("geo_region"),
                          *extra, measure)

    p = (keyed(pax, ["activity_type_code"], "passenger_count").where(F.col("operating_airline_key").isNotNull()).groupBy(*KPI_GRAIN)
         .agg(sum_excluding(F.col("passenger_count"), is_activity("THRU / TRANSIT")).cast("long")
              .alias("passengers_excl_transit")))
    lnd = (keyed(land, [], "landing_count").where(F.col("operating_airline_key").isNotNull()).groupBy(*KPI_GRAIN)
           .agg(F.sum("landing_count").cast("long").alias("landings")))
    return p, lnd


def null_safe_join(a: DataFrame, b: DataFrame, keys: list[str], how: str) -> DataFrame:
    b2 = b.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in b.columns if c not in keys])
    cond = None
    for k in keys:
        e = a[k].eqNullSafe(b2[f"__r_{k}"])
        cond = e if cond is None else cond & e
    joined = a.join(b2, cond, how)
    return joined.select(*[F.coalesce(a[k], b2[f"__r_{k}"]).alias(k) if how == "full_outer" else a[k] for k in keys],
                         *[c for c in joined.columns if c not in keys and not c.startswith("__r_")])


def kpi_from_sides(p: DataFrame, lnd: DataFrame) -> DataFrame:
    both = null_safe_join(p, lnd, KPI_GRAIN, "inner")
    return both.select(period_year("date_id").alias("year"), period_month("date_id").alias("month"), *KPI_GRAIN,
                       "passengers_excl_transit", "landings",
                       safe_divide("passengers_excl_transit", "landings").alias("passengers_per_landing"))


def passengers_per_landing_conformed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship KPI with every raw row counted once, by month, airline key and geography."""
    p, lnd = kpi_sides(feeds.passengers(spark, source_dir), feeds.landings(spark, source_dir))
    return kpi_from_sides(p, lnd)


def passenger_landing_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, how many (airline, geography) groups have passengers only, landings only, or both."""
    p, lnd = kpi_sides(feeds.passengers(spark, source_dir), feeds.landings(spark, source_dir))
    p = p.withColumn("__p", F.lit(True))
    lnd = lnd.withColumn("__l", F.lit(True))
    both = null_safe_join(p, lnd, KPI_GRAIN, "full_outer")
    coverage = (F.when(F.col("__p").isNotNull() & F.col("__l").isNotNull(), "both")
                .when(F.col("__p").isNotNull(), "passengers_only").otherwise("landings_only"))
    return both.groupBy("date_id", coverage.alias("coverage")).agg(
        F.count(F.lit(1)).cast("long").alias("groups"),
        F.sum("passengers_excl_transit").cast("long").alias("passengers_excl_transit"),
        F.sum("landings").cast("long").alias("landings"))


# ------------------------------------------------------------ reference SQL (DuckDB)

_N = sqltext.n
_PAX_GRAIN_SQL = f"""
  SELECT activity_period::BIGINT AS date_id,
         {sqltext.key('operating_airline_iata_code', 'operating_airline')} AS operating_airline_key,
         {_N('operating_airline')} AS operating_airline_name,
         {sqltext.key('published_airline_iata_code', 'published_airline')} AS published_airline_key,
         {_N('published_airline')} AS published_airline_name,
         {_N('geo_summary')} AS geo_summary, {_N('geo_region')} AS geo_region"""

FACT_PASSENGER_CONFORMED_SQL = f"""{_PAX_GRAIN_SQL},
         {_N('terminal')} AS terminal, {_N('boarding_area')} AS boarding_area,
         {_N('activity_type_code')} AS activity_type_code, {_N('price_category_code')} AS price_category_code,
         sum(passenger_count)::BIGINT AS passenger_count
  FROM passenger_stats GROUP BY ALL"""

FACT_LANDINGS_CONFORMED_SQL = f"""{_PAX_GRAIN_SQL},
         {', '.join(f"{_N(c)} AS {c}" for c in AIRCRAFT_PARTS)},
         sum(landing_count)::BIGINT AS landing_count, sum(total_landed_weight)::BIGINT AS total_landed_weight
  FROM landing_stats GROUP BY ALL"""

_KPI_SIDES_SQL = f"""
pk AS (SELECT activity_period::BIGINT AS date_id, {sqltext.key('operating_airline_iata_code', 'operating_airline')} AS k,
              {_N('geo_summary')} AS s, {_N('geo_region')} AS r,
              CASE WHEN {sqltext.transit('activity_type_code')} THEN 0 ELSE passenger_count END AS pe
       FROM passenger_stats),
p AS (SELECT date_id, k, s, r, sum(pe)::BIGINT AS pe FROM pk WHERE k IS NOT NULL GROUP BY date_id, k, s, r),
lk AS (SELECT activity_period::BIGINT AS date_id, {sqltext.key('operating_airline_iata_code', 'operating_airline')} AS k,
              {_N('geo_summary')} AS s, {_N('geo_region')} AS r, landing_count FROM landing_stats),
l AS (SELECT date_id, k, s, r, sum(landing_count)::BIGINT AS lc FROM lk WHERE k IS NOT NULL GROUP BY date_id, k, s, r)"""

PASSENGERS_PER_LANDING_CONFORMED_SQL = f"""WITH {_KPI_SIDES_SQL}
SELECT (p.date_id // 100)::BIGINT AS year, (p.date_id % 100)::BIGINT AS month, p.date_id, p.k AS operating_airline_key,
       p.s AS geo_summary, p.r AS geo_region, p.pe AS passengers_excl_transit, l.lc AS landings,
       {sqltext.div('p.pe', 'l.lc')} AS passengers_per_landing
FROM p JOIN l ON p.date_id = l.date_id AND p.k = l.k AND p.s IS NOT DISTINCT FROM l.s AND p.r IS NOT DISTINCT FROM l.r"""

PASSENGER_LANDING_COVERAGE_SQL = f"""WITH {_KPI_SIDES_SQL},
j AS (SELECT coalesce(p.date_id, l.date_id) AS date_id,
             CASE WHEN p.k IS NOT NULL AND l.k IS NOT NULL THEN 'both' WHEN p.k IS NOT NULL THEN 'passengers_only'
                  ELSE 'landings_only' END AS coverage, p.pe, l.lc
      FROM p FULL OUTER JOIN l ON p.date_id = l.date_id AND p.k = l.k
           AND p.s IS NOT DISTINCT FROM l.s AND p.r IS NOT DISTINCT FROM l.r)
SELECT date_id, coverage, count(*)::BIGINT AS groups, sum(pe)::BIGINT AS passengers_excl_transit,
       sum(lc)::BIGINT AS landings
FROM j GROUP BY ALL"""
