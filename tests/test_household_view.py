import pytest

from oracle import assert_matches
from tessa.plans import household_view as V


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_view_against_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert assert_matches(V.household_income_view(spark, root), V.HOUSEHOLD_INCOME_VIEW_SQL, root) > 0


def test_published_view_outlasts_the_session(spark, sf0001, sf001, tmp_path):
    V.household_view_publish(spark, sf0001, name="homes", out=str(tmp_path))
    assert V.household_view_publish(spark, sf001, name="homes", out=str(tmp_path)).columns == V.VIEW_COLUMNS
    other = spark.newSession()
    assert_matches(other.table("homes"), V.HOUSEHOLD_INCOME_VIEW_SQL, sf001)
    stages = {t.name for t in other.catalog.listTables() if t.name.startswith("homes")}
    assert stages == {"homes", "homes_members", "homes_totals", "homes_leases", "homes_tenure", "homes_prior_state", "homes_rows"}
    assert other.table("homes_leases").filter("effective_rent IS NOT NULL").count() > 0
