"""Declared schemas of the raw extracts.

Reading with a declared schema keeps types stable across extracts and lets Spark skip
footer inference; a file with a missing column reads it as NULL instead of failing later.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, INT, STR, DBL = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
DATE, TS = T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROPERTY_ASSET = _schema(
    ("propertyassetid", LONG), ("bu", STR), ("propertyname", STR), ("state", STR),
    ("unitcount", INT), ("isexclusionflag", INT), ("validto", TS), ("assettype", STR),
    ("active", INT), ("acquisition_date", DATE), ("latitude", DBL), ("longitude", DBL),
    ("combo", STR),
)

UNIT_SNAPSHOT = _schema(
    ("unitid", LONG), ("propertyassetid", LONG), ("unitname", STR), ("bedroomcount", INT),
    ("bathroomcount", T.DecimalType(4, 1)), ("marketrentrate", MONEY), ("activeind", INT),
    ("source", STR), ("etlcreateddate", TS), ("dl_loadts", TS),
)

LEASE = _schema(
    ("leaseid", LONG), ("leasingentityid", LONG), ("unitid", LONG), ("leasestartdate", DATE),
    ("leaseenddate", DATE), ("moveindate", DATE), ("moveoutdate", DATE),
    ("alternativerent", MONEY), ("leasestatus", STR), ("renewallease", STR), ("source", STR),
    ("sourcetable", STR),
)

LEASING_ENTITY = _schema(
    ("leasingentityid", LONG), ("income", MONEY), ("employmentadditionalincome", MONEY),
    ("activeind", INT), ("dl_iscurrent", INT), ("validfrom", TS), ("source", STR),
    ("leasingentitysource", STR), ("sourcekey", STR), ("priorstate", STR),
)

ENTITY_RELATION = _schema(
    ("primaryleid", LONG), ("relatedleid", LONG), ("activeind", INT), ("dl_iscurrent", INT),
    ("leasingrelationshiptype", STR), ("leasingrelationshipvalue", STR),
)

LEASE_RATE = _schema(
    ("leaseid", LONG), ("leaserateamount", MONEY), ("ratestartdate", DATE),
    ("leaseratetypename", STR),
)

ADDRESS = T.StructType([
    T.StructField("lat", DBL), T.StructField("lng", DBL), T.StructField("address_1", STR),
    T.StructField("address_2", STR), T.StructField("city", STR), T.StructField("state", STR),
    T.StructField("country", STR), T.StructField("postal_code", STR),
])

DEAL_RECORD = _schema(
    ("id", LONG), ("name", STR), ("stage", STR), ("full_address", STR), ("address", ADDRESS),
    ("property_ids", T.ArrayType(LONG, True)), ("units", INT), ("start_date", DATE),
    ("finish_date", DATE), ("last_updated", TS),
)

DEAL_FIELD = _schema(
    ("deal_id", LONG), ("property_id", LONG), ("field_definition_id", LONG), ("name", STR),
    ("value", STR), ("edit_value", STR),
)

FILM_SYNOPSIS = _schema(
    ("film_id", LONG), ("title", STR), ("genre", STR), ("description", STR),
)

RESIDENT_JOB = _schema(
    ("resident_id", LONG), ("leasingentityid", LONG), ("position", STR),
    ("employerindustry", STR), ("earliestmovein", STR), ("leasestartdate", STR),
    ("leaseenddate", STR), ("moveoutdate", STR),
)

TITLE_OVERRIDE = _schema(("position", STR), ("industry", STR))

FRIEND_EDGE = _schema(("src", STR), ("dst", STR))

PROPERTY_SOURCE = _schema(("propertyassetid", LONG), ("sourcekey", STR), ("activeind", INT))

PROPERTY_MAPPING = _schema(("propertyname", STR), ("bu", STR))

RENT_ROLL = _schema(
    ("community_name", STR), ("building", STR), ("unit_number", STR), ("lease_start_date", DATE),
    ("lease_end_date", DATE), ("effective_rent", MONEY), ("renewal", STR),
)

ENTITY_NAME = _schema(
    ("leasingentityid", LONG), ("householdname", STR), ("sourcekey", STR), ("activeind", INT),
)

SCHEMAS: dict[str, T.StructType] = {
    "property_asset": PROPERTY_ASSET,
    "unit_snapshot": UNIT_SNAPSHOT,
    "lease": LEASE,
    "leasing_entity": LEASING_ENTITY,
    "entity_relation": ENTITY_RELATION,
    "lease_rate": LEASE_RATE,
    "deal_record": DEAL_RECORD,
    "deal_field": DEAL_FIELD,
    "film_synopsis": FILM_SYNOPSIS,
    "resident_job": RESIDENT_JOB,
    "title_override": TITLE_OVERRIDE,
    "friend_edge": FRIEND_EDGE,
    "property_source": PROPERTY_SOURCE,
    "property_mapping": PROPERTY_MAPPING,
    "rent_roll": RENT_ROLL,
    "entity_name": ENTITY_NAME,
}
