"""Exported CSV files: record splitting, quarantine, typing; the CSV stage round trip."""

from __future__ import annotations

import datetime as dt
import tempfile

from hirescope.functions.csv_records import split_records
from hirescope.schemas import CSV_EXPORTS, JOB_DETAILS_COLUMNS
from hirescope.sources import csv

HEADER = ",".join(JOB_DETAILS_COLUMNS)


def test_split_records_quotes_bom_crlf_and_cut_off():
    text = ("\ufeff" + HEADER + "\r\n"
            'a,"b, ""q""",c,d,e,f,g,"line1\nline2",k,u1\r\n'
            "x,y\n"
            'a,b,c,d,e,f,g,h,"unfinished')
    out = split_records(text)["records"]
    assert out[0] == (1, ["a", 'b, "q"', "c", "d", "e", "f", "g", "line1\nline2", "k", "u1"], None)
    assert out[1][0] == 2 and out[1][2] == "field_count"
    assert out[2][0] == 3 and out[2][2] == "unclosed_quote"
    assert split_records(HEADER + "\na,b,c,d,e,f,g,h,i,j")["records"][0][2] == "no_line_end"


def test_scan_and_rejects(spark):
    content = HEADER + "\n" + "t,NA,,e,s,p,ap,d,k,u1\n" + "bad\n" + "t2,c,l,e,s,p,ap,d,k,u2"
    df = spark.createDataFrame([(1, 9, "f.csv", dt.datetime(2026, 1, 1), content)], CSV_EXPORTS)
    good = csv.scan_exports(df).collect()
    assert [(r.row_no, r.company, r.location, r.job_url) for r in good] == [(1, None, None, "u1")]
    assert sorted(tuple(r) for r in csv.export_rejects(df).collect()) == [(1, 2, "field_count"), (1, 3, "no_line_end")]


def test_stage_round_trip(spark, data_root):
    from hirescope.plans.warehouse import jobs
    j = jobs(spark, f"{data_root}/sf0.01")
    path = tempfile.mkdtemp(prefix="stage-") + "/jobs"
    csv.write_csv_stage(j, path)
    csv.write_csv_stage(j, path)  # overwriting replaces earlier content
    back = csv.read_csv_stage(spark, path)
    text_cols = [f.name for f in j.schema.fields if f.dataType.simpleString() == "string"]
    from pyspark.sql import functions as F
    expected = j.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text_cols else F.col(c) for c in j.columns])
    assert back.count() == j.count()
    assert expected.exceptAll(back).count() == 0 and back.exceptAll(expected).count() == 0


def test_split_records_round_trips_python_csv():
    """Random cells with commas, quotes, line breaks and non-ASCII text come back exactly."""
    import csv as pycsv
    import io

    from hypothesis import given, settings
    from hypothesis import strategies as st

    cell = st.text(alphabet=st.sampled_from(list('ab ,"\n\r₹–é\t')), max_size=12)
    record = st.lists(cell, min_size=10, max_size=10)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(record, max_size=6), st.booleans())
    def check(records, crlf):
        buf = io.StringIO()
        writer = pycsv.writer(buf, lineterminator="\r\n" if crlf else "\n", quoting=pycsv.QUOTE_MINIMAL)
        writer.writerow(JOB_DETAILS_COLUMNS)
        writer.writerows(records)
        out = split_records(buf.getvalue())["records"]
        assert [(r[1], r[2]) for r in out] == [(rec, None) for rec in records]

    check()


def test_details_csv_reader_matches_scan(spark, data_root):
    """Well-formed exported files read from disk give the same rows as scanning their contents."""
    import os

    import pyarrow.parquet as pq

    exports = pq.read_table(os.path.join(data_root, "sf0.01", "csv_exports.parquet")).to_pandas()
    folder = tempfile.mkdtemp(prefix="details-csv-")
    good_ids = []
    for r in exports.itertuples():
        split = split_records(r.content)
        if all(reason is None for _, _, reason in split["records"]) and not r.content.startswith("\ufeff"):
            with open(os.path.join(folder, f"{r.export_id}.csv"), "w", encoding="utf-8", newline="") as f:
                f.write(r.content)
            good_ids.append(r.export_id)
    assert good_ids
    got = csv.read_details_csv(spark, folder).collect()
    df = spark.createDataFrame(exports[exports.export_id.isin(good_ids)]
                               [["export_id", "run_id", "file_name", "exported_at", "content"]], CSV_EXPORTS)
    want = csv.scan_exports(df).select(*JOB_DETAILS_COLUMNS).collect()
    from row_checks import assert_same_rows
    assert_same_rows([tuple(x) for x in got], [tuple(x) for x in want])
