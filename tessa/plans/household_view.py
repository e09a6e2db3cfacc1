"""The household income view: who holds each first lease, what the household earns and pays, how long it stayed.

Members come from relations and from household names, rents and renewals from the rent roll before the lease and its
charges. The view can be computed as one plan, or published: then every stage is stored as a table that the next ones
read, and any session can query the view and the tables behind it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessa.operators import leases as L
from tessa.operators.tables import keep_first
from tessa.plans import households, rent_roll
from tessa.plans.rents import SOURCE_FAMILIES, source_family_expr
from tessa.session import table_dir
from tessa.sources.readers import read_table
from tessa.sources.sinks import catalog_table, publish_views

VIEW_COMMENT = "UPDATE: DAILY SOURCE: INTERNAL DATA"

# Output columns of the household income view, in order.
VIEW_COLUMNS = ["BU", "UNITID", "UNITNAME", "LEASINGENTITYID", "MOVEINDATE", "LEASESTARTDATE",
                "LEASEENDDATE", "MOVEOUTDATE", "INCOME", "bonus", "Incomes Adjusted(HH)",
                "BEDROOMCOUNT", "RESIDENTCOUNT", "roommateFlag", "rent", "RENEWAL", "RENEWED",
                "DURATION", "PMS", "PRIORSTATE", "STATE"]


def view_rows(leases: DataFrame, tenure: DataFrame, prior: DataFrame) -> DataFrame:
    """One row per business id, unit name and lease start (the smallest holder id), from the stored stages."""
    one = keep_first(leases.filter(F.col("bu").isNotNull()), ["leasingentityid"], [
        F.col("effective_rent").desc_nulls_last(), F.col("leasestartdate").asc_nulls_last(), F.col("bu").asc(), F.col("unitname").asc_nulls_last()])
    stay = tenure.select("leasingentityid", "first_movein", "last_start", "duration")
    joined = one.join(stay, "leasingentityid", "left").join(prior.select("leasingentityid", "priorstate"), "leasingentityid", "left")
    rent = F.coalesce("effective_rent", "rent", "leaserateamount")
    moved_earlier = F.when(F.abs(F.datediff("leasestartdate", "first_movein")) > 7, "Y").otherwise("N")
    view = joined.select(
        F.col("bu").alias("BU"), F.col("unitid").alias("UNITID"), F.col("unitname").alias("UNITNAME"),
        F.col("leasingentityid").alias("LEASINGENTITYID"), F.col("first_movein").alias("MOVEINDATE"),
        F.col("leasestartdate").alias("LEASESTARTDATE"), F.col("leaseenddate").alias("LEASEENDDATE"),
        F.col("moveoutdate").alias("MOVEOUTDATE"), F.col("income").alias("INCOME"), "bonus",
        L.annualize_income(F.col("income"), F.col("bonus"), rent).alias("Incomes Adjusted(HH)"),
        F.col("bedroomcount").alias("BEDROOMCOUNT"), F.col("residentcount").alias("RESIDENTCOUNT"),
        F.col("roommateflag").alias("roommateFlag"), rent.alias("rent"),
        F.coalesce("roll_renewal", "renewallease", moved_earlier).alias("RENEWAL"),
        F.when(F.col("last_start") > F.col("leasestartdate"), 1).otherwise(0).alias("RENEWED"),
        F.col("duration").alias("DURATION"), source_family_expr(F.col("source")).alias("PMS"),
        F.col("priorstate").alias("PRIORSTATE"), F.col("state").alias("STATE"))
    return keep_first(view, ["BU", "UNITNAME", "LEASESTARTDATE"], [F.col("LEASINGENTITYID").asc_nulls_last()])


def _build(spark: SparkSession, root: str, as_of: dt.date, keep: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """The view's rows; ``keep`` gets each stage with its name and returns what later stages read."""
    related = households.household_members(spark, root, as_of)
    members = keep("members", related.union(rent_roll.household_members_by_name(spark, root)).distinct())
    totals = keep("totals", L.household_totals(members, read_table(spark, root, "leasing_entity")))
    leases = households.lease_unit_rate_of(spark, root, totals)
    leases = keep("leases", leases.join(rent_roll.rents_in_place(spark, root), ["bu", "unitname", "leasestartdate"], "left"))
    tenure = keep("tenure", households.tenure_summary(spark, root, as_of))
    prior = keep("prior_state", households.prior_state(spark, root))
    return keep("rows", view_rows(leases, tenure, prior))


def household_income_view(spark: SparkSession, root: str, as_of: dt.date = households.DEFAULT_AS_OF) -> DataFrame:
    """The 21-column household income view as one plan."""
    return _build(spark, root, as_of, lambda _, stage: stage)


def household_view_publish(spark: SparkSession, root: str, as_of: dt.date = households.DEFAULT_AS_OF,
                           name: str = "household_income_vw", out: str | None = None) -> DataFrame:
    """Create or replace the household view in the catalog, after the stage tables that it rests on.

    Each run stores its stages in a new folder below ``out``, so a refresh doesn't disturb queries that are running.
    """
    base = f"{out or table_dir(spark, name)}/{uuid.uuid4().hex}"
    _build(spark, root, as_of, lambda stage, rows: catalog_table(rows, f"{name}_{stage}", f"{base}/{stage}"))
    columns = ", ".join(f"`{c}`" for c in VIEW_COLUMNS)
    publish_views(spark, [(name, VIEW_COLUMNS, VIEW_COMMENT, f"SELECT {columns} FROM `{name}_rows`")])
    return spark.table(name)


# ---- The same result in DuckDB SQL, for the tests ---------------------------------------

_MEMBERS_SQL = f"SELECT * FROM ({households.HOUSEHOLD_MEMBERS_SQL}) UNION SELECT * FROM ({rent_roll.HOUSEHOLD_MEMBERS_BY_NAME_SQL})"
_TOTALS_SQL = households.HOUSEHOLD_TOTALS_SQL.replace(households.HOUSEHOLD_MEMBERS_SQL, _MEMBERS_SQL)
_FAMILY_SQL = " ".join(f"WHEN lower(trim(source, ' \t\n\r\f\v')) IN ({', '.join(repr(n) for n in names)}) THEN '{family}'"
                       for family, names in SOURCE_FAMILIES.items())

HOUSEHOLD_INCOME_VIEW_SQL = f"""
WITH {rent_roll.PLACES_SQL},
listed AS (SELECT * FROM roll JOIN named USING (community) WHERE unit IS NOT NULL AND lease_start_date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY bu, unit, lease_start_date ORDER BY effective_rent DESC NULLS LAST, renewal NULLS LAST) = 1),
one AS (SELECT l.*, r.effective_rent, r.renewal AS roll_renewal, coalesce(r.effective_rent, l.rent, l.leaserateamount) AS paid
        FROM ({households.lease_unit_rate_sql(_TOTALS_SQL)}) l
        LEFT JOIN listed r ON r.bu = l.bu AND r.unit = l.unitname AND r.lease_start_date = l.leasestartdate
        WHERE l.bu IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY leasingentityid ORDER BY r.effective_rent DESC NULLS LAST, leasestartdate NULLS LAST, l.bu,
                                   unitname NULLS LAST) = 1)
SELECT bu, unitid, unitname, o.leasingentityid, first_movein, leasestartdate, leaseenddate, moveoutdate, income, bonus,
       CASE WHEN income < 100 THEN income * 2000 + coalesce(bonus, 0) WHEN income <= 1.25 * paid THEN income * 50 + coalesce(bonus, 0)
            WHEN income <= 15 * paid THEN income * 12 + coalesce(bonus, 0) ELSE income + coalesce(bonus, 0) END AS adjusted,
       bedroomcount, residentcount, roommateflag, paid,
       coalesce(roll_renewal, renewallease, CASE WHEN abs(leasestartdate - first_movein) > 7 THEN 'Y' ELSE 'N' END) AS renewal,
       CASE WHEN last_start > leasestartdate THEN 1 ELSE 0 END AS renewed, duration, CASE {_FAMILY_SQL} END AS pms, priorstate, state
FROM one o LEFT JOIN ({households.TENURE_SUMMARY_SQL}) t ON t.leasingentityid = o.leasingentityid
LEFT JOIN ({households.PRIOR_STATE_SQL}) s ON s.leasingentityid = o.leasingentityid
QUALIFY row_number() OVER (PARTITION BY bu, unitname, leasestartdate ORDER BY o.leasingentityid NULLS LAST) = 1
"""
