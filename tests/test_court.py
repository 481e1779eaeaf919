import json

import pytest
from pyspark.sql import functions as F
from quarry.plans import court
from quarry.session import new_database
from tests.support import assert_same, duck

CASES = [
    ("court_star_load", "COURT_STAR_LOAD_SQL"),
    ("judge_dimension", "JUDGE_DIMENSION_SQL"),
    ("casetype_dimension", "CASETYPE_DIMENSION_SQL"),
    ("court_constraint_report", "COURT_CONSTRAINT_REPORT_SQL"),
    ("judges_in_casetype", "JUDGES_IN_CASETYPE_SQL"),
    ("court_outcome_rollup", "COURT_OUTCOME_ROLLUP_SQL"),
    ("judge_party_conflicts", "JUDGE_PARTY_CONFLICTS_SQL"),
    ("liberal_share_by_year", "LIBERAL_SHARE_BY_YEAR_SQL"),
    ("judge_outcome_profile", "JUDGE_OUTCOME_PROFILE_SQL"),
    ("judge_casetype_outcomes", "JUDGE_CASETYPE_OUTCOMES_SQL"),
    ("judge_tenure", "JUDGE_TENURE_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference(spark, sf01, odd, job, sql):
    for base in (sf01, odd):
        assert_same(getattr(court, job)(spark, base), duck(base), getattr(court, sql))


def test_constraint_report_has_every_rule(spark, sf01):
    assert court.court_constraint_report(spark, sf01).count() == 22


def test_load_routes_rule_breakers_to_rejects(spark):
    long_name = "x" * 256
    # made-up cases: one judge under two parties, a null party, an over-long name
    rows = [
        (1, 2000, "Ann", "P1", "f", "r", 1, "t1", 1, "c1", 1),
        (2, 2001, "Ann", "P2", "f", "r", 1, "t1", 1, "c1", 0),  # same judge, second party
        (3, 2002, "Bob", None, "m", "r", 2, "t2", 1, "c1", 1),  # null party
        (4, 2003, long_name, "P1", "m", "r", 2, "t2", 1, "c1", None),
        (4, 2003, long_name, "P1", "m", "r", 2, "t2", 1, "c1", None),  # a copy of case 4
    ]
    df = spark.createDataFrame(rows, court.SCHEMAS["case_records"])
    star = court.star_schema(df)
    database = new_database(spark, "court_test")
    names = court.load_star(spark, star, database)
    assert sorted(r.case_id for r in spark.table(names["cases"]).collect()) == [1, 2, 3, 4]
    # one row for each judge with a valid one, so that cases 1 and 2 find Ann
    assert [(r.judge_id, r.judge_name, r.party_name) for r in spark.table(names["judges"]).collect()] == [(0, "Ann", "P1")]
    assert spark.table(names["casetype"]).count() == 2
    rejects = spark.table(names["rejects"]).where("table_name = 'judges'").collect()
    assert sorted(json.loads(r.row_json).get("party_name") or "" for r in rejects) == ["", "P1", "P2"]
    court.load_star(spark, star, database)  # a second run leaves the same tables
    assert spark.table(names["cases"]).count() == 4 and spark.table(names["rejects"]).count() == 3


def _tables(spark, names):
    return {table: sorted(map(tuple, spark.table(name).select("*").collect()), key=str) for table, name in names.items()}


@pytest.mark.parametrize("stopped_after", [None, "Dan", "Eve"])
def test_update_adds_missing_cases_and_keeps_judge_ids(spark, stopped_after):
    # made-up cases; Bob has no party, so his row is refused but his id is taken
    first = [(5, 2000, "Ann", "P", "f", "r", 1, "t1", 1, "c1", 1), (7, 2001, "Bob", None, "m", "r", 1, "t1", 1, "c1", 0)]
    later = [
        (1, 2002, "Eve", "P", "f", "r", 2, "t2", 1, "c1", 1),
        (2, 2002, "Bob", "Q", "m", "r", 1, "t1", 1, "c1", 1),  # has a party by now
        (3, 2002, "Dan", "P", "m", "r", 1, "t1", 1, "c1", 1),
        (4, 2002, "Dan", "P", "m", "r", 1, "t1", 1, None, 1),  # refused
        (5, 2000, "Zoe", "P", "f", "r", 1, "changed", 1, "changed", 1),  # loaded already
    ]
    schema = court.SCHEMAS["case_records"]
    database = new_database(spark, "court_test")
    names = court.load_star(spark, court.star_schema(spark.createDataFrame(first, schema)), database)
    if stopped_after:  # an earlier run had only written one of the two new judges
        number = {"Eve": 2, "Dan": 3}[stopped_after]
        gender = {"Eve": "f", "Dan": "m"}[stopped_after]
        spark.sql(f"INSERT INTO {names['judges']} VALUES ({number}, '{stopped_after}', 'P', '{gender}', 'r')")
    export = spark.createDataFrame(first + later + later[:1], schema)
    court.update_star(spark, export, database)
    tables = _tables(spark, names)
    judges = {name: number for number, name, *_ in tables["judges"]}
    assert judges == {"Ann": 0, "Bob": 1, "Eve": 2, "Dan": 3}
    assert [(case, judge) for case, _, _, judge, *_ in tables["cases"]] == [(1, 2), (2, 1), (3, 3), (5, 0), (7, 1)]
    assert tables["casetype"] == [(1, "t1"), (2, "t2")]
    court.update_star(spark, export, database)
    assert _tables(spark, names) == tables


def test_rollup_rounds_half_to_even_and_drops_null_party(spark):
    rows = [(i, 2000, "J", "P", "g", "r", 1, "t", 1, "c", 1 if i < 1 else 0) for i in range(8)]
    rows += [(100, 2000, "J", None, "g", "r", 1, "t", 1, "c", 1), (101, 2000, "K", "Q", "g", "r", 1, "t", 1, "c", None)]
    df = spark.createDataFrame(rows, court.SCHEMAS["case_records"])
    got = {r.party_name: r for r in court.outcome_rollup(df).collect()}
    assert set(got) == {"P", "Q"}
    assert got["P"].percent_liberal == 12.0  # 1/8 = 12.5% rounds to even
    assert (got["Q"].total_cases, got["Q"].num_lib_decisions, got["Q"].percent_liberal) == (0, 0, None)


def test_judge_estimates_within_tolerance(spark, sf01, odd):
    for base in (sf01, odd):
        cases = court.read_table(spark, base, "case_records")
        exact = cases.groupBy("casetype_id", "casetype_name").agg(
            F.count_distinct("case_id").alias("c"), F.count_distinct("judge_name").alias("j"))
        est = court.approx_judges_per_casetype(spark, base)
        rows = est.join(exact, ["casetype_id", "casetype_name"], "full").collect()
        assert rows
        errs = []
        for r in rows:
            assert r.cases == r.c
            err = abs(r.judges_estimate - r.j) / r.j
            assert err <= 0.15
            errs.append(err)
        assert sum(errs) / len(errs) <= 0.05


def test_forecast_learns_from_earlier_cases_only(spark):
    # made-up cases: one party mostly decides liberally; a new judge and a null party come later
    def case(i, year, party, outcome):
        return (i, year, f"judge {i % 7}" if year < 2016 else "new judge", party, "f", "x", 1, "motions", 1, "civil", outcome)

    early = [case(i, 2000, "D" if i % 2 else "R", int((i % 10 != 1) if i % 2 else (i % 10 == 0))) for i in range(400)]
    late = [case(1000, 2016, "D", 0), case(1001, 2017, "R", 1), case(1002, 2018, None, None)]
    changed = [(*row[:-1], 1) for row in late]
    columns = "case_id long, case_year long, judge_name string, party_name string, gender_name string, race_name string, " \
              "casetype_id long, casetype_name string, category_id long, category_name string, libcon_id int"
    first, second = (
        {r.case_id: r.liberal_chance for r in court.outcome_chances(spark.createDataFrame(early + rows, columns)).collect()}
        for rows in (late + late[:1], changed)
    )
    assert first[1000] > 0.6 > 0.4 > first[1001] and 0 < first[1002] < 1
    assert all(abs(first[i] - second[i]) < 1e-9 for i in first)
    only_late = court.outcome_chances(spark.createDataFrame(late, columns)).collect()
    assert {r.liberal_chance for r in only_late} == {0.5}
