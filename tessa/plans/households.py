"""Households: eligible holders, members, totals, first leases with rents, tenure and prior state.

Every step is a job of its own, so that each can be checked and reused; ``household_view`` brings them together.

Scale notes: the only large inputs are ``unit_snapshot`` (reduced to one row per unit or
per unit-property pair before any join) and ``lease``; everything else is keyed by entity
id, so every join is an equi-join on an id that adaptive execution can broadcast or split
when one id is hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessa.operators import leases as L
from tessa.operators.tables import keep_first
from tessa.session import table_dir
from tessa.sources.readers import read_table
from tessa.sources.sinks import overwrite_table

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def holders_of(eligible: DataFrame) -> DataFrame:
    return eligible.select(F.col("leasingentityid").alias("holder_id")).distinct()


def members_of(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    lease, units, props, rel = _tables(spark, root, "lease", "unit_snapshot", "property_asset", "entity_relation")
    return L.household_members(holders_of(L.eligible_leases(lease, units, props, as_of)), rel)


def totals_of(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    (entity,) = _tables(spark, root, "leasing_entity")
    return L.household_totals(members_of(spark, root, as_of), entity)


def lease_unit_rate_of(spark: SparkSession, root: str, totals: DataFrame) -> DataFrame:
    """First lease of each household in ``totals`` with unit, property version and earliest rent charge.

    One row per business id, unit name, lease start and holder: the newest property
    version wins (open validity first), then the lower household income.
    """
    lease, units, props, rates = _tables(spark, root, "lease", "unit_snapshot", "property_asset", "lease_rate")
    first = L.first_lease(lease, extra=["renewallease", "alternativerent"])
    households = totals.join(first.withColumnRenamed("leasingentityid", "holder_id"), "holder_id", "left")
    unit = L.unit_attributes(units)
    versions = props.select("propertyassetid", "bu", "propertyname", "state", "validto")
    rate = L.earliest_rent_rate(rates).drop("ratestartdate")
    joined = (households.join(unit, "unitid", "left").join(versions, "propertyassetid", "left")
              .join(rate, "leaseid", "left"))
    best = keep_first(joined, ["bu", "unitname", "leasestartdate", "holder_id"], [
        F.col("validto").desc_nulls_first(), F.col("income").asc_nulls_first(), F.col("propertyassetid").asc_nulls_last(),
        F.col("propertyname").asc_nulls_last(), F.col("state").asc_nulls_last()])
    return best.select(
        F.col("holder_id").alias("leasingentityid"), "leaseid", "bu", "propertyname", "state", "unitname",
        "unitid", "bedroomcount", "bathroomcount", "moveindate", "leasestartdate", "leaseenddate", "moveoutdate",
        "renewallease", "income", "bonus", "residentcount", "source", "roommateflag",
        F.col("alternativerent").alias("rent"), "leaserateamount", "validto")


# ---- registered reports -------------------------------------------------------------

def eligible_leases(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Holders (with source) of valid started tenant leases in owned properties."""
    lease, units, props = _tables(spark, root, "lease", "unit_snapshot", "property_asset")
    return L.eligible_leases(lease, units, props, as_of)


def latest_identity(spark: SparkSession, root: str) -> DataFrame:
    """Newest active, current entity version per resident id."""
    return L.latest_identity(read_table(spark, root, "leasing_entity"))


def household_members(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Members of each eligible holder's household."""
    return members_of(spark, root, as_of)


def household_totals(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Household income, bonus, resident count and roommate flag per holder."""
    return totals_of(spark, root, as_of)


def first_lease(spark: SparkSession, root: str) -> DataFrame:
    """Each holder's earliest lease with a lived-in status."""
    return L.first_lease(read_table(spark, root, "lease"))


def lease_unit_rate(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First lease with unit, newest property version and earliest rent charge."""
    return lease_unit_rate_of(spark, root, totals_of(spark, root, as_of))


def tenure_summary(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Latest start, earliest move-in, renewal and months stayed per holder."""
    return L.tenure(read_table(spark, root, "lease"), as_of)


def annualized_income(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Household income as a yearly figure, judged against the first lease's rent."""
    (lease,) = _tables(spark, root, "lease")
    rent = L.first_lease(lease, extra=["alternativerent"]).select(
        F.col("leasingentityid").alias("holder_id"), F.col("alternativerent").alias("rent"))
    totals = totals_of(spark, root, as_of)
    return (totals.join(rent, "holder_id", "left")
            .select("holder_id", "income", "bonus", "rent",
                    L.annualize_income(F.col("income"), F.col("bonus"), F.col("rent")).alias("adjusted_income")))


def prior_state(spark: SparkSession, root: str) -> DataFrame:
    """Prior state of residence per lease holder."""
    lease, entity, rel = _tables(spark, root, "lease", "leasing_entity", "entity_relation")
    holders = lease.filter(F.col("leasingentityid").isNotNull()).select("leasingentityid").distinct()
    return L.prior_state(holders, entity, rel)


CHECKED_KEYS = {"lease": ["leaseid", "leasingentityid"], "leasing_entity": ["leasingentityid"],
                "entity_relation": ["primaryleid", "relatedleid"], "lease_rate": ["leaseid"]}


def lease_tables_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the lease-side tables, write them without repeated rows, and count key breaks.

    Checks per table: rows, repeated rows, rows with a NULL key, leases ending on or before
    their start, and orphans (charges of unknown leases, relations to unknown entities).
    """
    base = out or table_dir(spark, "lease_tables")
    tables = {n: read_table(spark, root, n) for n in CHECKED_KEYS}
    checks = []
    for name, df in tables.items():
        overwrite_table(df.distinct(), f"{base}/{name}")
        null_key = F.lit(False)
        for k in CHECKED_KEYS[name]:
            null_key = null_key | F.col(k).isNull()
        counts = [F.count("*").alias("rows"), F.count(F.when(null_key, 1)).alias("null_key")]
        if name == "lease":
            bad = (F.col("leasestartdate").isNotNull() & F.col("leaseenddate").isNotNull()
                   & (F.col("leaseenddate") <= F.col("leasestartdate")))
            counts.append(F.count(F.when(bad, 1)).alias("bad_dates"))
        stats = df.agg(*counts).withColumn("repeated_rows", F.col("rows") - F.lit(df.distinct().count()))
        checks.append(stats.select(F.lit(name).alias("table"), F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in stats.columns]), F.array(*[F.col(c).cast("long") for c in stats.columns])))
            .alias("check", "n")))
    lease_ids = tables["lease"].select("leaseid").distinct()
    entity_ids = tables["leasing_entity"].select(F.col("leasingentityid").alias("id")).distinct()
    rate_orphans = tables["lease_rate"].join(lease_ids, "leaseid", "left_anti").agg(F.count("*").alias("n"))
    rel = tables["entity_relation"]
    rel_orphans = (rel.join(entity_ids.withColumn("p_ok", F.lit(True)), rel.primaryleid == F.col("id"), "left")
                   .drop("id")
                   .join(entity_ids.withColumn("r_ok", F.lit(True)), rel.relatedleid == F.col("id"), "left")
                   .agg(F.count(F.when(F.col("p_ok").isNull() | F.col("r_ok").isNull(), 1)).alias("n")))
    checks.append(rate_orphans.select(F.lit("lease_rate").alias("table"), F.lit("orphans").alias("check"), "n"))
    checks.append(rel_orphans.select(F.lit("entity_relation").alias("table"), F.lit("orphans").alias("check"), "n"))
    out_df = checks[0]
    for c in checks[1:]:
        out_df = out_df.unionByName(c)
    return out_df


# ---- The same results in DuckDB SQL, for the tests -------------------------------------

ELIGIBLE_LEASES_SQL = """
SELECT DISTINCT l.leasingentityid, l.source FROM lease l
WHERE l.leasestartdate < DATE '2025-01-01' AND l.leasestartdate IS NOT NULL AND l.leaseenddate IS NOT NULL
  AND l.leaseenddate > l.leasestartdate AND l.sourcetable = 'ResTenants' AND l.leasestatus IN ('0', '1', '4')
  AND l.unitid IN (SELECT u.unitid FROM unit_snapshot u JOIN property_asset p ON u.propertyassetid = p.propertyassetid
                   WHERE p.validto IS NULL AND p.unitcount > 0 AND p.bu IS NOT NULL)
"""

LATEST_IDENTITY_SQL = """
SELECT leasingentityid, validfrom, income, source, sourcekey, trim(split_part(sourcekey, '*', 4), ' \t\n\r\f\v') AS household
FROM (SELECT *, row_number() OVER (PARTITION BY leasingentityid ORDER BY validfrom DESC, income DESC NULLS LAST,
                                   sourcekey ASC) AS rn
      FROM leasing_entity WHERE activeind = 1 AND dl_iscurrent = 1) WHERE rn = 1
"""

_HOLDERS_SQL = f"SELECT DISTINCT leasingentityid AS holder_id FROM ({ELIGIBLE_LEASES_SQL})"

HOUSEHOLD_MEMBERS_SQL = f"""
WITH rel AS (SELECT * FROM entity_relation WHERE activeind = 1 AND dl_iscurrent = 1)
SELECT DISTINCT h.holder_id,
       coalesce(CASE WHEN r2.relatedleid = h.holder_id THEN r1.relatedleid ELSE r2.relatedleid END, h.holder_id)
         AS member_id,
       r2.leasingrelationshipvalue AS relation_value
FROM ({_HOLDERS_SQL}) h
LEFT JOIN rel r1 ON h.holder_id = r1.primaryleid
LEFT JOIN rel r2 ON r1.relatedleid = r2.primaryleid
"""

HOUSEHOLD_TOTALS_SQL = f"""
SELECT m.holder_id, CAST(sum(e.income) AS DECIMAL(28,2)) AS income,
       CAST(sum(e.employmentadditionalincome) AS DECIMAL(28,2)) AS bonus,
       count(m.member_id) AS residentcount,
       CASE WHEN count(CASE WHEN lower(m.relation_value) LIKE '%room%' THEN 1 END) > 0 THEN 1 ELSE 0 END AS roommateflag
FROM ({HOUSEHOLD_MEMBERS_SQL}) m
LEFT JOIN (SELECT * FROM leasing_entity WHERE activeind = 1 AND dl_iscurrent = 1) e ON m.member_id = e.leasingentityid
GROUP BY m.holder_id
"""

FIRST_LEASE_SQL = """
WITH h AS (SELECT DISTINCT leasingentityid FROM lease WHERE leasingentityid IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY leasingentityid
                                                  ORDER BY leasestartdate ASC NULLS LAST, leaseid) AS rn
                     FROM lease WHERE leasestatus IN ('0', '1', '2', '3', '4')) WHERE rn = 1)
SELECT h.leasingentityid, f.leaseid, f.unitid, f.leasestartdate, f.leaseenddate, f.moveindate, f.moveoutdate
FROM h LEFT JOIN f ON h.leasingentityid = f.leasingentityid
"""

TENURE_SUMMARY_SQL = """
WITH v AS (SELECT * FROM lease WHERE leasestartdate IS NOT NULL AND leaseenddate IS NOT NULL
           AND leasestartdate < DATE '2025-01-01' AND leaseenddate > leasestartdate),
a AS (SELECT leasingentityid, max(leasestartdate) AS last_start, min(moveindate) AS first_movein,
             arg_max_null(moveoutdate, (leasestartdate, leaseid)) AS last_moveout,
             arg_max_null(renewallease, (leasestartdate, leaseid)) AS latest_renewal,
             count(DISTINCT leasestartdate) AS starts
      FROM v GROUP BY leasingentityid)
SELECT leasingentityid, last_start, first_movein, last_moveout,
       CASE WHEN starts > 1 THEN 1 ELSE 0 END AS renewed,
       coalesce(latest_renewal, CASE WHEN abs(last_start - first_movein) > 7 THEN 'Y' ELSE 'N' END) AS renewal,
       CAST(12 * (year(coalesce(last_moveout, DATE '2025-01-01')) - year(first_movein))
            + month(coalesce(last_moveout, DATE '2025-01-01')) - month(first_movein) AS INTEGER) AS duration
FROM a
"""

ANNUALIZED_INCOME_SQL = f"""
WITH t AS ({HOUSEHOLD_TOTALS_SQL}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY leasingentityid
                                                  ORDER BY leasestartdate ASC NULLS LAST, leaseid) AS rn
                     FROM lease WHERE leasestatus IN ('0', '1', '2', '3', '4')) WHERE rn = 1)
SELECT t.holder_id, t.income, t.bonus, f.alternativerent AS rent,
       CAST(CASE WHEN t.income IS NULL THEN NULL
            WHEN t.income < 100 THEN t.income * 2000 + coalesce(t.bonus, 0)
            WHEN f.alternativerent IS NOT NULL AND t.income <= 1.25 * f.alternativerent
              THEN t.income * 50 + coalesce(t.bonus, 0)
            WHEN f.alternativerent IS NOT NULL AND t.income <= 15 * f.alternativerent
              THEN t.income * 12 + coalesce(t.bonus, 0)
            ELSE t.income + coalesce(t.bonus, 0) END AS DECIMAL(38,2)) AS adjusted_income
FROM t LEFT JOIN f ON t.holder_id = f.leasingentityid
"""

def lease_unit_rate_sql(totals: str) -> str:
    """First leases with unit, property version and charge for the households that a query gives."""
    codes = ", ".join(f"'{code}'" for code in L.RENT_CODES)
    return f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY leasingentityid ORDER BY leasestartdate NULLS LAST, leaseid) AS rn
           FROM lease WHERE leasestatus IN ('0', '1', '2', '3', '4')) WHERE rn = 1),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unitid ORDER BY etlcreateddate DESC, dl_loadts DESC, unitname NULLS LAST,
        propertyassetid NULLS FIRST) AS rn FROM unit_snapshot) WHERE rn = 1),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY leaseid ORDER BY ratestartdate NULLS LAST, leaserateamount DESC NULLS LAST) AS rn
      FROM lease_rate WHERE lower(leaseratetypename) IN ({codes})) WHERE rn = 1)
SELECT t.holder_id AS leasingentityid, f.leaseid, p.bu, p.propertyname, p.state, u.unitname, f.unitid, u.bedroomcount, u.bathroomcount,
       f.moveindate, f.leasestartdate, f.leaseenddate, f.moveoutdate, f.renewallease, t.income, t.bonus, t.residentcount, u.source,
       t.roommateflag, f.alternativerent AS rent, c.leaserateamount, p.validto
FROM ({totals}) t LEFT JOIN f ON f.leasingentityid = t.holder_id LEFT JOIN u ON u.unitid = f.unitid
LEFT JOIN property_asset p ON p.propertyassetid = u.propertyassetid LEFT JOIN c ON c.leaseid = f.leaseid
QUALIFY row_number() OVER (PARTITION BY p.bu, u.unitname, f.leasestartdate, t.holder_id ORDER BY p.validto DESC NULLS FIRST,
                           t.income NULLS FIRST, p.propertyassetid NULLS LAST, p.propertyname NULLS LAST, p.state NULLS LAST) = 1
"""


LEASE_UNIT_RATE_SQL = lease_unit_rate_sql(HOUSEHOLD_TOTALS_SQL)

PRIOR_STATE_SQL = """
WITH newest AS (SELECT * FROM (
       SELECT leasingentityid, validfrom, nullif(trim(priorstate), '') AS priorstate, leasingentitysource, row_number() OVER (
              PARTITION BY leasingentityid ORDER BY validfrom DESC, nullif(trim(priorstate), '') NULLS LAST, leasingentitysource NULLS LAST) AS rn
       FROM leasing_entity) WHERE rn = 1),
passed AS (SELECT n.leasingentityid AS from_id, n.priorstate, n.validfrom, max(r.relatedleid) AS to_id
           FROM newest n JOIN entity_relation r ON r.primaryleid = n.leasingentityid
           JOIN newest t ON t.leasingentityid = r.relatedleid AND lower(t.leasingentitysource[1]) = 't'
           WHERE n.priorstate IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM passed QUALIFY row_number() OVER (PARTITION BY to_id ORDER BY validfrom DESC, from_id) = 1)
SELECT h.leasingentityid, b.priorstate, b.from_id AS source_entity_id
FROM (SELECT DISTINCT leasingentityid FROM lease WHERE leasingentityid IS NOT NULL) h LEFT JOIN best b ON b.to_id = h.leasingentityid
"""

LEASE_TABLES_LOAD_SQL = """
SELECT 'lease' AS "table", 'rows' AS "check", count(*) AS n FROM lease
UNION ALL SELECT 'lease', 'repeated_rows', (SELECT count(*) FROM lease) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lease))
UNION ALL SELECT 'lease', 'null_key', count(*) FROM lease WHERE leaseid IS NULL OR leasingentityid IS NULL
UNION ALL SELECT 'lease', 'bad_dates', count(*) FROM lease WHERE leasestartdate IS NOT NULL
  AND leaseenddate IS NOT NULL AND leaseenddate <= leasestartdate
UNION ALL SELECT 'leasing_entity', 'rows', count(*) FROM leasing_entity
UNION ALL SELECT 'leasing_entity', 'repeated_rows', (SELECT count(*) FROM leasing_entity)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM leasing_entity))
UNION ALL SELECT 'leasing_entity', 'null_key', count(*) FROM leasing_entity WHERE leasingentityid IS NULL
UNION ALL SELECT 'entity_relation', 'rows', count(*) FROM entity_relation
UNION ALL SELECT 'entity_relation', 'repeated_rows', (SELECT count(*) FROM entity_relation)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM entity_relation))
UNION ALL SELECT 'entity_relation', 'null_key', count(*) FROM entity_relation WHERE primaryleid IS NULL OR relatedleid IS NULL
UNION ALL SELECT 'entity_relation', 'orphans', count(*) FROM entity_relation r
  WHERE r.primaryleid NOT IN (SELECT leasingentityid FROM leasing_entity WHERE leasingentityid IS NOT NULL)
     OR r.relatedleid NOT IN (SELECT leasingentityid FROM leasing_entity WHERE leasingentityid IS NOT NULL)
     OR r.primaryleid IS NULL OR r.relatedleid IS NULL
UNION ALL SELECT 'lease_rate', 'rows', count(*) FROM lease_rate
UNION ALL SELECT 'lease_rate', 'repeated_rows', (SELECT count(*) FROM lease_rate)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM lease_rate))
UNION ALL SELECT 'lease_rate', 'null_key', count(*) FROM lease_rate WHERE leaseid IS NULL
UNION ALL SELECT 'lease_rate', 'orphans', count(*) FROM lease_rate
  WHERE leaseid NOT IN (SELECT leaseid FROM lease WHERE leaseid IS NOT NULL) OR leaseid IS NULL
"""
