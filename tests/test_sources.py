import datetime as dt
import os
import tempfile

from quarry.operators import stack_by_name
from quarry.sources.delimited import read_delimited, write_delimited


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_quoted_fields_and_null_tokens_round_trip(spark):
    rows = [(1, 'a "b", c', None), (2, "NA", "x"), (3, "", " padded ")]
    df = spark.createDataFrame(rows, "id long, s string, t string")
    path = os.path.join(_scratch(), "out")
    write_delimited(df, path, null_token="NA", quote_all=True)
    back = read_delimited(spark, path, "id long, s string, t string", null_token="NA")
    got = sorted(tuple(r) for r in back.collect())
    # the literal text NA is indistinguishable from the null token
    assert got == [(1, 'a "b", c', None), (2, None, "x"), (3, "", " padded ")]


def test_several_null_tokens_and_types(spark):
    folder = _scratch()
    with open(os.path.join(folder, "t.csv"), "w") as f:
        f.write('id,v,ts\n1,NA,2020-01-02 03:04:05.678\n2,N/A,null\n3,7,2021-12-31 23:59:59.000\n')
    df = read_delimited(spark, folder, "id long, v long, ts timestamp_ntz", null_token=["NA", "N/A", "null"],
                        timestamp_format="yyyy-MM-dd HH:mm:ss.SSS")
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, None, dt.datetime(2020, 1, 2, 3, 4, 5, 678000)), (2, None, None),
                   (3, 7, dt.datetime(2021, 12, 31, 23, 59, 59))]


def test_schema_inference_when_no_schema(spark):
    folder = _scratch()
    with open(os.path.join(folder, "t.csv"), "w") as f:
        f.write("a,b\n1,x\n2,y\n")
    df = read_delimited(spark, folder)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string"]


def test_stack_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id long, text string")
    b = spark.createDataFrame([(2,)], "id long")
    got = sorted(tuple(r) for r in stack_by_name([a, b, a]).collect())
    assert got == [(1, "x"), (1, "x"), (2, None)]


def test_stored_tables_match_their_declared_schemas(spark, sf01, odd):
    from quarry.sources.tables import SCHEMAS, schema_report

    declared_columns = sum(len(ddl.split(", ")) for ddl in SCHEMAS.values())
    for base in (sf01, odd):
        report = schema_report(spark, base)
        assert report.where("status <> 'ok'").count() == 0
        assert report.count() == declared_columns


def test_schema_report_flags_differences(spark):
    from quarry.sources.tables import schema_report

    folder = _scratch()
    # made-up venues table with a changed type and an extra column
    spark.createDataFrame([(1, "v", "c", "AZ", "100", 1)],
                          "venue_id long, venue_name string, venue_city string, venue_state string, "
                          "venue_seats string, extra int").write.parquet(os.path.join(folder, "venues.parquet"))
    got = {(r.column_name, r.status) for r in schema_report(spark, folder, ["venues"]).collect()}
    assert ("venue_seats", "type_differs") in got and ("extra", "extra") in got and ("venue_id", "ok") in got
