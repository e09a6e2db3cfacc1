"""Lease and household building blocks.

Each function takes the raw tables as DataFrames plus explicit parameters (``as_of``, code
lists) and returns a plan; nothing is collected. Joins are equi-joins on ids, so Spark
picks broadcast or sort-merge by size at run time, and every "one row per key" step is a
``row_number`` with a total order so that results do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessa.operators.tables import current_rows, keep_first

# Lease statuses of started tenancies: 0 current, 1 past, 4 notice given.
ELIGIBLE_STATUSES = ["0", "1", "4"]
# Statuses of leases that were ever lived in (adds 2 and 3, transfers and evictions).
LIVED_STATUSES = ["0", "1", "2", "3", "4"]

# Charge codes that carry the base rent of a lease, compared lower-cased.
RENT_CODES = ["comrent", "laprent", "rentres", "s8rent", "rentpro", "resrent", "rentstbm",
              "prefrent", "rentstab", ".rent", "rent", "leaserent", "cha-rent", "haprent",
              "prorent", "rentc", "rnta", "rnta2"]


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def unit_properties(units: DataFrame) -> DataFrame:
    """Every (unitid, propertyassetid) pair seen in the unit snapshots."""
    return units.select("unitid", "propertyassetid").distinct()


def eligible_leases(lease: DataFrame, units: DataFrame, props: DataFrame, as_of: dt.date,
                    statuses: Sequence[str] = ELIGIBLE_STATUSES,
                    source_table: str = "ResTenants") -> DataFrame:
    """Distinct (holder, source) of valid started tenant leases in owned properties.

    A property qualifies through its current version (open validity) with units and a
    business id. The unit-to-property map is reduced to distinct pairs before the join, so
    the large snapshot table is shuffled once, pre-aggregated on the map side.
    """
    good_props = (props.filter(F.col("validto").isNull() & (F.col("unitcount") > 0) & F.col("bu").isNotNull())
                  .select("propertyassetid").distinct())
    good_units = unit_properties(units).join(good_props, "propertyassetid", "left_semi").select("unitid").distinct()
    start, end = F.col("leasestartdate"), F.col("leaseenddate")
    valid = lease.filter(start.isNotNull() & end.isNotNull() & (start < date_lit(as_of)) & (end > start)
                         & (F.col("sourcetable") == source_table) & F.col("leasestatus").isin(list(statuses)))
    return valid.join(good_units, "unitid", "left_semi").select("leasingentityid", "source").distinct()


def latest_identity(entity: DataFrame) -> DataFrame:
    """Newest active, current version per entity id, with the household name of its key."""
    rows = current_rows(entity)
    newest = keep_first(rows, ["leasingentityid"], [
        F.col("validfrom").desc(), F.col("income").desc_nulls_last(), F.col("sourcekey").asc()])
    return newest.select("leasingentityid", "validfrom", "income", "source", "sourcekey",
                         F.regexp_replace(F.split_part("sourcekey", F.lit("*"), F.lit(4)), r"^\s+|\s+$", "").alias("household"))


def household_members(holders: DataFrame, relation: DataFrame) -> DataFrame:
    """Holder to prospect to members along active, current relations.

    ``holders`` has one column ``holder_id``. A member equal to the holder is replaced by
    the prospect; a holder without a second hop is its own member with a NULL value.
    """
    rel = current_rows(relation).select("primaryleid", "relatedleid", "leasingrelationshipvalue")
    hop1 = rel.select(F.col("primaryleid").alias("holder_id"), F.col("relatedleid").alias("prospect_id"))
    hop2 = rel.select(F.col("primaryleid").alias("prospect_id"), F.col("relatedleid").alias("member_raw"),
                      F.col("leasingrelationshipvalue").alias("relation_value"))
    walked = holders.join(hop1, "holder_id", "left").join(hop2, "prospect_id", "left")
    member = F.when(F.col("member_raw") == F.col("holder_id"), F.col("prospect_id")).otherwise(F.col("member_raw"))
    return (walked.select("holder_id", F.coalesce(member, F.col("holder_id")).alias("member_id"), "relation_value")
            .distinct())


def household_totals(members: DataFrame, entity: DataFrame) -> DataFrame:
    """Income, bonus, resident count and roommate flag per holder.

    Members are joined to all their active, current versions; a member with two relation
    values or two versions counts twice, as the totals are over joined rows.
    """
    ent = current_rows(entity).select(F.col("leasingentityid").alias("member_id"), "income",
                                      F.col("employmentadditionalincome").alias("bonus"))
    joined = members.join(ent, "member_id", "left")
    roommate = F.lower(F.col("relation_value")).contains("room")
    return (joined.groupBy("holder_id")
            .agg(F.sum("income").alias("income"), F.sum("bonus").alias("bonus"),
                 F.count("member_id").alias("residentcount"),
                 F.count(F.when(roommate, 1)).alias("roommates"))
            .select("holder_id", "income", "bonus", "residentcount",
                    F.when(F.col("roommates") > 0, 1).otherwise(0).alias("roommateflag")))


LEASE_FIELDS = ["leaseid", "unitid", "leasestartdate", "leaseenddate", "moveindate", "moveoutdate"]


def first_lease(lease: DataFrame, statuses: Sequence[str] = LIVED_STATUSES,
                extra: Sequence[str] = ()) -> DataFrame:
    """Each holder's earliest lease with a lived-in status; NULL fields when it has none.

    One window over the holder's leases ranks qualifying leases first, so holders without
    one keep a row without a second pass or join.
    """
    fields = list(LEASE_FIELDS) + [c for c in extra if c not in LEASE_FIELDS]
    ok = F.col("leasestatus").isin(list(statuses))
    ranked = keep_first(lease.filter(F.col("leasingentityid").isNotNull()).withColumn("_ok", ok),
                        ["leasingentityid"],
                        [F.col("_ok").desc(), F.col("leasestartdate").asc_nulls_last(), F.col("leaseid").asc()])
    return ranked.select("leasingentityid", *[F.when(F.col("_ok"), F.col(c)).alias(c) for c in fields])


def month_boundaries(start: Column, end: Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end`` (31 Jan to 1 Feb is 1)."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def tenure(lease: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest start, earliest move-in, renewal and months stayed per holder over valid leases."""
    start, end = F.col("leasestartdate"), F.col("leaseenddate")
    valid = lease.filter(start.isNotNull() & end.isNotNull() & (start < date_lit(as_of)) & (end > start))
    latest = F.struct(start, F.col("leaseid"))
    agg = (valid.groupBy("leasingentityid")
           .agg(F.max(start).alias("last_start"), F.min("moveindate").alias("first_movein"),
                F.max_by("moveoutdate", latest).alias("last_moveout"),
                F.max_by("renewallease", latest).alias("latest_renewal"),
                F.count_distinct(start).alias("starts")))
    gap_renewal = F.when(F.abs(F.datediff("last_start", "first_movein")) > 7, "Y").otherwise("N")
    return agg.select(
        "leasingentityid", "last_start", "first_movein", "last_moveout",
        F.when(F.col("starts") > 1, 1).otherwise(0).alias("renewed"),
        F.coalesce(F.col("latest_renewal"), gap_renewal).alias("renewal"),
        month_boundaries(F.col("first_movein"), F.coalesce(F.col("last_moveout"), date_lit(as_of))).alias("duration"))


def annualize_income(income: Column, bonus: Column, rent: Column) -> Column:
    """Yearly household income from a figure that may be hourly, weekly, monthly or annual.

    First match: under 100 is hourly (x2000); up to 1.25 rents is weekly (x50); up to 15
    rents is monthly (x12); otherwise annual. The bonus is added, NULL as 0. A NULL rent
    skips the two rent bands; a NULL income stays NULL.
    """
    b = F.coalesce(bonus, F.lit(0))
    return (F.when(income.isNull(), F.lit(None))
            .when(income < 100, income * 2000 + b)
            .when(rent.isNotNull() & (income <= F.lit(1.25).cast("decimal(3,2)") * rent), income * 50 + b)
            .when(rent.isNotNull() & (income <= 15 * rent), income * 12 + b)
            .otherwise(income + b)).cast("decimal(38,2)")


def earliest_rent_rate(rates: DataFrame, codes: Sequence[str] = RENT_CODES) -> DataFrame:
    """Earliest rent charge per lease among the rent codes (ties: larger amount, NULL last)."""
    rent_rows = rates.filter(F.lower(F.col("leaseratetypename")).isin(list(codes)))
    first = keep_first(rent_rows, ["leaseid"], [
        F.col("ratestartdate").asc_nulls_last(), F.col("leaserateamount").desc_nulls_last()])
    return first.select("leaseid", "leaserateamount", "ratestartdate")


def unit_attributes(units: DataFrame) -> DataFrame:
    """Latest snapshot attributes of each unit: name, rooms, property and source."""
    latest = keep_first(units.select("unitid", "unitname", "bedroomcount", "bathroomcount",
                                     "propertyassetid", "source", "etlcreateddate", "dl_loadts"),
                        ["unitid"], [F.col("etlcreateddate").desc(), F.col("dl_loadts").desc(),
                                     F.col("unitname").asc_nulls_last(), F.col("propertyassetid").asc()])
    return latest.drop("etlcreateddate", "dl_loadts")


def prior_state(holders: DataFrame, entity: DataFrame, relation: DataFrame,
                related_prefix: str = "t") -> DataFrame:
    """Prior state of residence per holder, passed along a relation from a related entity.

    Each entity's newest version gives its prior state (blank counts as none, and a blank
    newest version does not fall back to an older one). The state is handed to the
    entity's newest related tenant (the related entity's source label starts with
    ``related_prefix``); when several entities point at one holder the newest wins.
    """
    versions = entity.select("leasingentityid", "validfrom",
                             F.nullif(F.trim("priorstate"), F.lit("")).alias("priorstate"),
                             "leasingentitysource")
    newest = keep_first(versions, ["leasingentityid"], [
        F.col("validfrom").desc(), F.col("priorstate").asc_nulls_last(), F.col("leasingentitysource").asc_nulls_last()])
    stated = newest.filter(F.col("priorstate").isNotNull()).select(
        F.col("leasingentityid").alias("from_id"), "priorstate", F.col("validfrom").alias("from_validfrom"))
    tenants = (newest.filter(F.lower(F.left(F.col("leasingentitysource"), F.lit(1))) == related_prefix.lower())
               .select(F.col("leasingentityid").alias("relatedleid")))
    links = (relation.select(F.col("primaryleid").alias("from_id"), "relatedleid")
             .join(tenants, "relatedleid", "left_semi").distinct())
    passed = keep_first(stated.join(links, "from_id"), ["from_id"], [F.col("relatedleid").desc()])
    per_holder = keep_first(passed, ["relatedleid"], [F.col("from_validfrom").desc(), F.col("from_id").asc()])
    return (holders.join(per_holder.select(F.col("relatedleid").alias("leasingentityid"), "priorstate",
                                           F.col("from_id").alias("source_entity_id")),
                         "leasingentityid", "left"))


def members_by_name(lease: DataFrame, units: DataFrame, props: DataFrame, entity: DataFrame,
                    names: DataFrame, relation: DataFrame,
                    relation_type: str = "household contact") -> DataFrame:
    """Household members found by household name: ``(holder_id, member_id, relation_value)``.

    A lease holder's household name is part 4 of its entity key. Entity-name rows
    (leasingentityid, householdname, sourcekey) whose key's first two parts (system and
    property) equal the lease property's source key and whose household name matches
    name the household's members, if they are known entities and the related side of an
    active relation of ``relation_type`` (lower case; any case and hyphens in the data).
    ``props`` needs (propertyassetid, sourcekey, activeind); ``units`` needs (unitid,
    propertyassetid, activeind).
    """
    def key_part(k: int) -> Column:
        return F.split_part("sourcekey", F.lit("*"), F.lit(k))

    def active(df: DataFrame) -> DataFrame:
        return df.filter(F.col("activeind") == 1)

    places = (unit_properties(active(units)).join(active(props).select("propertyassetid", F.col("sourcekey").alias("place")).distinct(),
                                                  "propertyassetid").select("unitid", "place").distinct())
    known = active(entity).select("leasingentityid", key_part(4).alias("household")).distinct()
    holders = (lease.select("leasingentityid", "unitid").distinct().join(places, "unitid").join(known, "leasingentityid")
               .select(F.col("leasingentityid").alias("holder_id"), "household", "place").distinct())
    related = (active(relation).filter(F.translate(F.lower("leasingrelationshiptype"), "-", " ") == relation_type)
               .select(F.col("relatedleid").alias("member_id"), F.col("leasingrelationshipvalue").alias("relation_value")).distinct())
    named = (active(names).join(known, "leasingentityid", "left_semi")
             .select(F.col("leasingentityid").alias("member_id"), F.col("householdname").alias("household"),
                     F.concat(key_part(1), F.lit("*"), key_part(2)).alias("place")).distinct())
    return (holders.join(named, ["household", "place"]).select("holder_id", "member_id").distinct()
            .join(related, "member_id").select("holder_id", "member_id", "relation_value"))
