import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from tessa.operators import leases as L
from tessa.plans import households

ORACLE_JOBS = ["eligible_leases", "latest_identity", "household_members", "household_totals",
               "first_lease", "tenure_summary", "annualized_income", "lease_tables_load", "lease_unit_rate", "prior_state"]


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_against_sql(spark, sf001, name):
    df = getattr(households, name)(spark, sf001)
    assert assert_matches(df, getattr(households, name.upper() + "_SQL"), sf001) > 0


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_odd_rows_against_sql(spark, odd, name):
    df = getattr(households, name)(spark, odd)
    assert_matches(df, getattr(households, name.upper() + "_SQL"), odd)


def test_income_bands(spark):
    rows = [(Decimal(v), None, Decimal("1000.00")) for v in ["99", "100", "1250", "1251", "15001"]]
    rows += [(Decimal("500"), Decimal("10"), None), (None, Decimal("5"), Decimal("1000"))]
    df = spark.createDataFrame(rows, "i decimal(28,2), b decimal(28,2), r decimal(18,2)")
    got = [r[0] for r in df.select(L.annualize_income(F.col("i"), F.col("b"), F.col("r"))).collect()]
    assert got == [Decimal("198000.00"), Decimal("5000.00"), Decimal("62500.00"), Decimal("15012.00"),
                   Decimal("15001.00"), Decimal("510.00"), None]


def test_month_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1)),
                                (dt.date(2023, 12, 1), dt.date(2024, 1, 31)),
                                (dt.date(2024, 3, 5), dt.date(2024, 3, 30))], "s date, e date")
    got = [r[0] for r in df.select(L.month_boundaries(F.col("s"), F.col("e"))).collect()]
    assert got == [1, 1, 0]


def test_members_hand_case(spark):
    # holder 1 -> prospect 2 -> members 1 (replaced by 2) and 3; holder 4 has no relations
    holders = spark.createDataFrame([(1,), (4,)], "holder_id long")
    rel = spark.createDataFrame([(1, 2, 1, 1, "Household Contact", None), (2, 1, 1, 1, "Household Contact", "Self"),
                                 (2, 3, 1, 1, "Roommate", "Roommate"), (2, 5, 0, 1, "Roommate", "Old")],
                                "primaryleid long, relatedleid long, activeind int, dl_iscurrent int, "
                                "leasingrelationshiptype string, leasingrelationshipvalue string")
    got = sorted(tuple(r) for r in L.household_members(holders, rel).collect())
    assert got == [(1, 2, "Self"), (1, 3, "Roommate"), (4, 4, None)]


def test_members_by_name_hand_case(spark):
    # made-up entities, names and relations for the test
    lease = spark.createDataFrame([(10, 100)], "leasingentityid long, unitid long")
    units = spark.createDataFrame([(100, 5, 1)], "unitid long, propertyassetid long, activeind int")
    props = spark.createDataFrame([(5, "yardi*500005", 1)], "propertyassetid long, sourcekey string, activeind int")
    entity = spark.createDataFrame([(10, "yardi*500005*101*Smith", 1), (11, "yardi*500005*101*Smith", 1),
                                    (12, "yardi*500005*101*Smith", 1)],
                                   "leasingentityid long, sourcekey string, activeind int")
    names = spark.createDataFrame([(11, "Smith", "yardi*500005*x", 1), (12, "Jones", "yardi*500005*x", 1)],
                                  "leasingentityid long, householdname string, sourcekey string, activeind int")
    rel = spark.createDataFrame([(10, 11, 1, "Household-Contact", "Spouse"), (10, 12, 1, "Household-Contact", "Child"),
                                 (10, 11, 0, "Household-Contact", "Old")],
                                "primaryleid long, relatedleid long, activeind int, leasingrelationshiptype string, "
                                "leasingrelationshipvalue string")
    got = sorted(tuple(r) for r in L.members_by_name(lease, units, props, entity, names, rel).collect())
    assert got == [(10, 11, "Spouse")]
