"""File loads: CSV and workbook round trips, type mapping, cleaning and stored tables."""

import datetime as dt
import io
import tracemalloc
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape

import pytest

from cohortlens.operators import loading, loading_sql
from cohortlens.plans import load_jobs
from cohortlens.sources.csv import check_suffix, ingest_csv
from cohortlens.sources.warehouse import catalog_name, publish_table, quote_table_name
from cohortlens.sources.workbooks import ingest_workbooks, read_first_sheet
from tests.conftest import assert_matches_sql


def test_cleaning(spark):
    df = spark.createDataFrame([("NULL", 1.0), ("a/b\\c", float("nan")), ("12:30", 2.0), ("O'Neil", None),
                                (" NULL", 3.0), ("08/2023", 4.0)], "t string, x double")
    out = [(r.t, r.x) for r in loading.sanitize_values(df).collect()]
    assert out == [(None, 1.0), ("abc", None), ("12:30", 2.0), ("O'Neil", None), (" NULL", 3.0), ("082023", 4.0)]


def test_conform_types(spark):
    df = spark.createDataFrame([(1, Decimal("1.50"), True, dt.datetime(2024, 1, 2, 3, 4, 5, 120000),
                                 dt.date(2024, 1, 2), "x")],
                               "a int, b decimal(18,2), c boolean, d timestamp_ntz, e date, f string")
    out = loading.conform_types(df)
    assert out.schema.simpleString() == "struct<a:bigint,b:double,c:boolean,d:string,e:string,f:string>"
    r = out.collect()[0]
    assert (r.b, r.d, r.e) == (1.5, "2024-01-02 03:04:05.12", "2024-01-02")


def test_matches_statements(spark, odd_dir):
    assert_matches_sql(load_jobs.run_conform_types(spark, odd_dir), odd_dir,
                       loading_sql.CONFORMED_GOAL_TRANSACTIONS_SQL)
    assert_matches_sql(load_jobs.run_sanitize_values(spark, odd_dir), odd_dir, loading_sql.SANITIZED_GOALS_SQL)


def test_only_csv_and_workbooks_load():
    assert check_suffix("/x/a.CSV") == ".csv" and check_suffix("/x/b.xlsx") == ".xlsx"
    with pytest.raises(ValueError):
        check_suffix("/x/c.json")


CSV_TEXT = (
    "id,name,score,flag,when\n"
    "1,plain,1.5,true,2024-01-02 03:04:05.000001\n"
    '2,"with, comma",2,false,2024-01-02 03:04:05.100000\n'
    '3,"say ""hi""",,true,\n'
    '4," padded ",-3e2,,2024-01-02 00:00:00.000000\n'
    "5,back\\slash/NULL,4,false,2024-02-03 04:05:06.000000\n"
)


def test_csv_types_and_text_kept(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text(CSV_TEXT)
    df = ingest_csv(spark, str(path))
    assert df.schema.simpleString() == "struct<id:bigint,name:string,score:double,flag:boolean,when:string>"
    rows = df.orderBy("id").collect()
    assert [r.name for r in rows] == ["plain", "with, comma", 'say "hi"', " padded ", "back\\slash/NULL"]
    assert rows[2].score is None and rows[3].flag is None and rows[2].when is None
    assert rows[0].when == "2024-01-02 03:04:05.000001"


def test_csv_table_load_is_idempotent(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text(CSV_TEXT)
    first = load_job_rows(spark, str(path))
    second = load_job_rows(spark, str(path))
    assert first == second and len(first) == 5
    assert [r[1] for r in first][4] == "backslashNULL"


def load_job_rows(spark, path):
    return sorted(tuple(r) for r in load_jobs.load_file_to_table(spark, path, "load test rows").collect())


def test_publish_table_any_name_with_views(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (3, 4)], "user_id bigint, v bigint")
    name = "weird name.with `quotes`"
    for _ in range(2):
        preview = publish_table(df, name, bucket_by="user_id", buckets=2,
                                views={"weird view": "SELECT user_id, sum(v) AS v FROM {table} GROUP BY user_id"})
        assert preview.count() == 1
    assert spark.table(quote_table_name(name)).count() == 3
    assert sorted(tuple(r) for r in spark.table(quote_table_name("weird view")).collect()) == [(1, 4), (3, 4)]
    assert catalog_name(name) != catalog_name("weird name.with quotes")


def _workbook(header, rows):
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, bool):
            return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
    body = "".join(f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r)) + "</row>"
                   for i, r in enumerate([header, *rows], start=1))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/'
                   'relationships"><sheets><sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbooks_round_trip(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(_workbook(["id", "name", "ok"], [[1, "x & y", True], [2, " sp ", None]]))
    (tmp_path / "b.xlsx").write_bytes(_workbook(["name", "id"], [["z", 3]]))
    (tmp_path / "notes.txt").write_text("ignored")
    df = ingest_workbooks(spark, str(tmp_path), "id bigint, name string, ok boolean")
    assert sorted(tuple(r) for r in df.collect()) == [(1, "x & y", True), (2, " sp ", None), (3, "z", None)]


def test_csv_keeps_breaks_blanks_and_long_numbers(spark, tmp_path):
    from cohortlens.sources import csv
    path = tmp_path / "a.csv"
    path.write_text('id,note\n12345678901234567890,"one\ntwo"\n12345678901234567891,  x \n')
    got = csv.ingest_csv(spark, str(path))
    assert sorted(map(tuple, got.collect())) == [("12345678901234567890", "one\ntwo"), ("12345678901234567891", "  x ")]
    csv.export_csv(got, str(tmp_path / "out"))
    again = csv.read_csv_snapshot(spark, str(tmp_path / "out"), got.schema)
    assert sorted(again.collect()) == sorted(got.collect())


def test_csv_record_with_surplus_fields_is_an_error(spark, tmp_path):
    import pytest
    from cohortlens.sources import csv
    path = tmp_path / "a.csv"
    path.write_text("id,note\n1,a\n2,b,c\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        csv.ingest_csv(spark, str(path)).collect()


def test_failed_replacement_leaves_the_old_table(spark):
    import pytest
    from pyspark.sql import functions as F
    from cohortlens.sources.warehouse import publish_table, quote_table_name
    publish_table(spark.range(3), "kept rows", views={"kept view": "SELECT count(*) AS n FROM {table}"})
    with pytest.raises(Exception):
        publish_table(spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), "kept rows")
    assert spark.table(quote_table_name("kept rows")).count() == 3
    assert spark.table(quote_table_name("kept view")).first()[0] == 3


def test_replacements_leave_one_copy_of_the_files(spark):
    import os
    root = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    for n in (3, 4, 5):
        publish_table(spark.range(n).withColumnRenamed("id", "user_id"), "one copy", bucket_by="user_id", buckets=2)
    table = catalog_name("one copy")
    assert [d for d in os.listdir(root) if d.startswith(table)] == [table]
    assert spark.table(quote_table_name("one copy")).count() == 5


def test_table_is_stored_beside_files_that_no_catalog_knows(spark):
    import os
    root = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    os.makedirs(f"{root}/taken_place/left_over")
    for n in (3, 4):
        publish_table(spark.range(n), "taken_place")
        assert spark.table("taken_place").count() == n
    assert os.path.isdir(f"{root}/taken_place/left_over")


def test_steps_are_saved_without_a_checkpoint_setting():
    # A session of its own, whose settings name no folder.
    import os
    import subprocess
    import sys
    code = ("from cohortlens.session import build_session, shared_path\n"
            "spark = build_session('local[1]', shuffle_partitions=1)\n"
            "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
            "shared_path(spark, 'x')\nprint('rows', spark.range(3).checkpoint().count())")
    env = {**os.environ, "SPARK_CONF_DIR": os.path.dirname(os.path.abspath(__file__))}
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, env=env, timeout=300,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert "rows 3" in done.stdout, done.stderr[-2000:]


def test_dated_workbook_loads_from_path_and_name_alone(spark, tmp_path):
    import datetime as dt
    import io
    import zipfile
    import pytest
    from cohortlens.plans.load_jobs import load_file_to_table
    plain = _workbook(["id", "day", "part"], [[1, 45292, 1.7], [2, 45293.5, 2]])
    dated = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(plain)) as old, zipfile.ZipFile(dated, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            for number in ("45292", "45293.5"):
                at = text.find(f"<v>{number}</v>")
                if at >= 0:
                    cell = text.rfind("<c ", 0, at)
                    text = text[:cell] + '<c s="1" ' + text[cell + 3:]
            new.writestr(name, text)
        new.writestr("xl/styles.xml", '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                     '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    path = tmp_path / "dated.xlsx"
    path.write_bytes(dated.getvalue())
    rows = ingest_workbooks(spark, str(path)).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, dt.datetime(2024, 1, 1), 1.7), (2, dt.datetime(2024, 1, 2, 12), 2.0)]
    assert load_file_to_table(spark, str(path), "dated rows").count() == 2
    assert ingest_workbooks(spark, str(path), "part decimal(5,1)").agg({"part": "sum"}).first()[0].as_tuple() == (0, (3, 7), -1)
    with pytest.raises(Exception, match="does not fit"):
        ingest_workbooks(spark, str(path), "part bigint").collect()


def test_uploads_of_both_kinds_make_one_table(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,part,ok,note,none\n1,NA,true,"x ""y""\nz/",\n2,1.5,NULL,NA,\n')
    (tmp_path / "b.csv").write_text("id,part,ok,note,none\n3,2,false,  w ,\n")
    (tmp_path / "c.xlsx").write_bytes(_workbook(["note", "id", "part", "none"], [["v", 4, 3, 7], [None, 5, None, None]]))
    for _ in range(2):
        out = load_jobs.load_uploads_to_table(spark, str(tmp_path), "both kinds")
    assert [t for _, t in out.dtypes] == ["bigint", "double", "boolean", "string", "bigint"]
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, None, True, 'x "y"\nz', None), (2, 1.5, None, "NA", None), (3, 2.0, False, "  w ", None),
        (4, 3.0, None, "v", 7), (5, None, None, None, None)]


def test_uploads_with_other_headers_are_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note\n1,a\n")
    (tmp_path / "b.csv").write_text("note,id\nb,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        load_jobs.load_uploads_to_table(spark, str(tmp_path), "mixed headers")
    with pytest.raises(ValueError):
        (tmp_path / "none").mkdir()
        load_jobs.load_uploads_to_table(spark, str(tmp_path / "none"), "nothing")


def test_long_sheets_are_read_row_by_row():
    content = _workbook(["id", "name"], [[i, f"name {i}"] for i in range(20_000)])
    tracemalloc.start()
    try:
        rows = sum(1 for _ in read_first_sheet(content))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 20_001
    assert peak < 2_000_000
