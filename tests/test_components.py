"""Co-residence networks against a union-find over independently computed groups."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerframe import schemas
from ledgerframe.operators import occupancy, reports, trailing
from ledgerframe.plans.occupancy import OCCUPANCY_GROUP_ASSIGNMENT_SQL
from tests.compare import duck
from tests.fixtures_util import txn_rows_df


def union_find_components(assignments):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for customer, address, seq in assignments:
        find(customer)
        key = (address, seq)
        if key in groups:
            a, b = find(groups[key]), find(customer)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            groups[key] = customer
    members = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    out = {}
    for root, cs in members.items():
        smallest = min(cs)
        for c in cs:
            out[c] = (smallest, len(cs))
    return out


def spark_components(df):
    return {r["customer_id"]: (r["component_id"], r["component_size"]) for r in occupancy.co_residence_components(df).collect()}


def test_components_match_union_find(spark, sf001):
    from ledgerframe.sources.tables import read_stays

    con = duck(sf001)
    rows = con.execute(f"SELECT customer_id, address_id, group_seq FROM ({OCCUPANCY_GROUP_ASSIGNMENT_SQL})").fetchall()
    assert spark_components(read_stays(spark, sf001)) == union_find_components(rows)


stay = st.tuples(
    st.sampled_from([f"c{i}" for i in range(8)]), st.sampled_from(["X", "Y", "Z"]), st.integers(0, 30), st.integers(0, 6)
).map(lambda t: (t[0], t[1], t[2], t[2] + t[3]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(stay, min_size=1, max_size=20))
def test_components_on_random_stays(spark, stays):
    df = spark.createDataFrame(stays, schemas.STAY)
    assigned = [(r["customer_id"], r["address_id"], r["group_seq"]) for r in occupancy.assign_groups(df).collect()]
    assert spark_components(df) == union_find_components(assigned)


def test_unrounded_statistics_keep_every_decimal_place(spark):
    rows = txn_rows_df(spark, [("A", 3, "AA", 1.005)])
    row = trailing.trailing_stats(rows).where("transaction_day = 4").first()
    assert (row["avg_transaction"], row["aa_total"]) == (1.005, 1.005)
    assert reports.daily_totals(rows).first()["transaction_sum"] == 1.005
