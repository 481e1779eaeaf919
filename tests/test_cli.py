import os
import tempfile

from quarry.__main__ import main
from quarry.jobs import all_jobs


def test_every_named_job_is_listed():
    jobs = all_jobs()
    assert {"votes_hourly_share", "court_star_load", "movie_rating_profile", "business_still_good"} <= set(jobs)
    assert len(jobs) >= 60


def test_runs_a_job_into_a_folder(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
    assert main(["big_venues", sf001, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf001, "venues.parquet")).where(
        "venue_seats > 10000").count()


def test_explain_prints_the_plan(sf001, capsys):
    assert main(["edu_emails", sf001, "--explain"]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "StringEndsWith(email,.edu)" in out


def test_schema_check_passes_on_the_stored_tables(sf001):
    assert main(["--check-schemas", sf001]) == 0


def test_schema_check_fails_when_a_column_is_missing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up movies table without its genres column
    spark.createDataFrame([(1, "M")], "movieId long, title string").write.parquet(os.path.join(folder, "movies.parquet"))
    from quarry.sources.tables import schema_report

    got = {(r.column_name, r.status) for r in schema_report(spark, folder, ["movies"]).collect()}
    assert got == {("movieId", "ok"), ("title", "ok"), ("genres", "missing")}
