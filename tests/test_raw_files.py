"""Raw CSV text and ZIP archives: Spark parsing against Python's csv module,
and hand-made files with reordered headers, quotes, torn lines and a readme."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile

import pytest

from tarmac.operators.cleaning import clean_flights
from tarmac.schema import RECORD_COLUMNS
from tarmac.sources import archives, csv_text
from tarmac.sources.tables import read_table


def _expected_records(files: dict[str, list[str]]):
    """Brute force: Python's csv module, mapping by each file's header."""
    out = {}
    for key, lines in files.items():
        header = next(csv.reader([lines[0]]))
        for no, line in enumerate(lines[1:], start=2):
            fields = next(csv.reader([line])) if line else [""]
            if len(fields) != len(header):
                continue
            rec = dict(zip(header, fields))
            out[(key, no)] = {n: (rec.get(n) or None) for n, _ in RECORD_COLUMNS}
    return out


def _norm(name, value, dtype):
    if value is None:
        return None
    if dtype == "date":
        return str(value)
    if dtype in ("int", "double"):
        return float(value)
    return value


TYPES = {n: t.simpleString() for n, t in RECORD_COLUMNS}


def _compare(actual_rows, expected, key_cols):
    assert len(actual_rows) == len(expected)
    for r in actual_rows:
        d = r.asDict()
        key = (tuple(d[k] for k in key_cols[:-1]) if len(key_cols) > 2 else d[key_cols[0]], d["line_no"])
        exp = expected[key]
        for name, t in TYPES.items():
            assert _norm(name, d[name], t) == _norm(name, exp[name], t), (key, name)


def test_read_monthly_csv_matches_python_csv(spark, sf001):
    lines = read_table(spark, sf001, "csv_lines")
    files: dict[str, list[str]] = {}
    for r in lines.orderBy("file_path", "line_no").collect():
        files.setdefault(r.file_path, []).append(r.line)
    expected = _expected_records({k: v for k, v in files.items() if k.endswith(".csv")})
    records, rejects = csv_text.read_monthly_csv(lines)
    _compare(records.collect(), expected, ["file_path", "line_no"])
    assert rejects.count() > 0


def test_ingest_archives_matches_python_zip(spark, sf001):
    blobs = read_table(spark, sf001, "archive_blobs")
    files = {}
    for r in blobs.collect():
        with zipfile.ZipFile(io.BytesIO(r.content)) as z:
            for name in z.namelist():
                if name.endswith(".csv"):
                    text = z.read(name).decode("utf-8")
                    files[(r.path, name)] = text.splitlines()
    expected = _expected_records(files)
    rows = archives.archive_records(blobs).collect()
    assert len(rows) == len(expected)
    for r in rows:
        exp = expected[((r.path, r.member), r.line_no)]
        for name, t in TYPES.items():
            assert _norm(name, r[name], t) == _norm(name, exp[name], t)


HEADER_A = ("Year,Month,DayofMonth,DayOfWeek,FlightDate,UniqueCarrier,AirlineID,TailNum,FlightNum,"
            "Origin,OriginCityName,Dest,DestCityName,CRSDepTime,DepTime,DepDelay,DepDelayMinutes,"
            "CRSArrTime,ArrTime,ArrDelay,ArrDelayMinutes,Cancelled,CancellationCode,Diverted,Distance,")
HEADER_B = ("FlightDate,Year,Month,DayofMonth,DayOfWeek,UniqueCarrier,AirlineID,FlightNum,TailNum,"
            "Dest,DestCityName,Origin,OriginCityName,CRSDepTime,DepTime,DepDelay,DepDelayMinutes,"
            "Cancelled,CancellationCode,CRSArrTime,ArrTime,ArrDelay,ArrDelayMinutes,Diverted,Distance")
# Invented cities and flights, made up for this test.
FILE_A = [
    HEADER_A,
    '2008,3,4,2,2008-03-04,ZZ,1,N1,10,AAA,"Qua, ""Old"" Town, XY",BBB,"Ünné, QZ",710,708.00,-2.00,0.00,'
    "830,825.00,-5.00,0.00,0.00,,0.00,100.00,",
    '2008,3,4,2,2008-03-04,ZZ,1,N1,11,AAA,"Qua, XY",BBB,"Bee, QZ",900,,,,1000,,,,1.00,B,0.00,100.00,',
    '2008,3,5,3,2008-03-05,ZZ,1,N1,12,AAA,"Qua',
]
FILE_B = [
    HEADER_B,
    "2008-04-01,2008,4,1,2,ZZ,1,13,N2,CCC,Sea,AAA,Ay,1200,1210.00,10.00,10.00,0.00,,1300,1305.00,5.00,"
    "5.00,0.00,50.00",
]


def test_reordered_headers_quotes_and_torn_lines(spark):
    rows = ([("d/2008/a.csv", i + 1, line) for i, line in enumerate(FILE_A)]
            + [("d/2008/b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
            + [("d/2008/empty.csv", 1, HEADER_A), ("d/2008/readme.html", 1, "<html>")])
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    records, rejects = csv_text.read_monthly_csv(lines)
    got = {(r.file_path, r.line_no): r for r in records.collect()}
    assert set(got) == {("d/2008/a.csv", 2), ("d/2008/a.csv", 3), ("d/2008/b.csv", 2)}
    first = got[("d/2008/a.csv", 2)]
    assert first.OriginCityName == 'Qua, "Old" Town, XY' and first.DestCityName == "Ünné, QZ"
    assert first.DepTime == 708 and first.ArrDelay == -5.0 and first.FlightDate == dt.date(2008, 3, 4)
    assert got[("d/2008/a.csv", 3)].DepTime is None
    b = got[("d/2008/b.csv", 2)]
    assert (b.Origin, b.Dest, b.CRSArrTime, b.FlightNum, b.TailNum) == ("AAA", "CCC", 1300, "13", "N2")
    assert [(r.file_path, r.line_no) for r in rejects.collect()] == [("d/2008/a.csv", 4)]
    cleaned = clean_flights(records, keep=("file_path",)).collect()
    assert sorted(r.FlightNum for r in cleaned) == ["10", "13"]
    counts = {(r.file_path, r.fields): (r.header_fields, r.lines)
              for r in csv_text.audit_field_counts(lines).collect()}
    assert counts[("d/2008/a.csv", 26)] == (26, 2)
    assert counts[("d/2008/a.csv", 11)] == (26, 1)
    assert counts[("d/2008/empty.csv", None)] == (26, 0)
    assert counts[("d/2008/readme.html", None)] == (1, 0)
    cols = {(r.file_path, r.position): r for r in csv_text.audit_columns(lines).collect()}
    assert cols[("d/2008/a.csv", 11)].sample_value == 'Qua, "Old" Town, XY'
    assert cols[("d/2008/a.csv", 26)].column_name == "" and not cols[("d/2008/a.csv", 26)].kept
    assert cols[("d/2008/b.csv", 1)].kept and cols[("d/2008/empty.csv", 1)].sample_value is None
    assert not any(k[0].endswith(".html") for k in cols)


def test_folder_readers(spark, tmp_path):
    raw = tmp_path / "raw" / "2008"
    raw.mkdir(parents=True)
    (raw / "a.csv").write_text("\n".join(FILE_A) + "\n", encoding="utf-8")
    (raw / "b.csv").write_text("\n".join(FILE_B) + "\n", encoding="utf-8")
    (raw / "readme.html").write_text("<html></html>\n")
    lines = csv_text.read_lines(spark, str(tmp_path / "raw"))
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(os.path.basename(r.file_path), []).append((r.line_no, r.line))
    assert sorted(by_file["a.csv"]) == list(enumerate(FILE_A, start=1))
    records, _ = csv_text.read_monthly_csv(lines)
    assert records.count() == 3
    arch = tmp_path / "archives" / "2008"
    arch.mkdir(parents=True)
    with zipfile.ZipFile(arch / "x.zip", "w") as z:
        z.writestr("m3.csv", "\n".join(FILE_A) + "\n")
        z.writestr("m4.csv", "\r\n".join(FILE_B))
        z.writestr("readme.html", "<html></html>")
    recs = csv_text.split_rejects(archives.parsed_folder(spark, str(tmp_path / "archives")), archives.MEMBER_KEYS)[0].collect()
    assert sorted((r.member, r.line_no) for r in recs) == [("m3.csv", 2), ("m3.csv", 3), ("m4.csv", 2)]


def test_clean_monthly_files_job(spark, tmp_path):
    from tarmac.plans import jobs

    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "a.csv").write_text("\n".join(FILE_A) + "\n", encoding="utf-8")
    (raw / "b.csv").write_text("\n".join(FILE_B) + "\n", encoding="utf-8")
    out = str(tmp_path / "out")
    for _ in range(2):
        funnel = {os.path.basename(r.file_path): (r.rows_read, r.rows_completed, r.rows_clean)
                  for r in jobs.clean_monthly_files_job(spark, str(raw), out).collect()}
    assert funnel == {"a.csv": (2, 1, 1), "b.csv": (1, 1, 1)}
    assert spark.read.parquet(f"{out}/flights").count() == 2


@pytest.mark.parametrize("fmt", ["parquet"])
def test_clean_flights_job(spark, tmp_path, odd, fmt):
    from tarmac.plans import jobs

    out = str(tmp_path / "clean")
    counts = jobs.clean_flights_job(spark, os.path.join(odd, "ontime_raw.parquet"), out, fmt)
    raw = read_table(spark, odd, "ontime_raw")
    assert counts["rows_read"] == raw.count()
    assert counts["rows_kept"] == clean_flights(raw).count()
    assert spark.read.parquet(f"{out}/parquet").count() == counts["rows_kept"]
    assert spark.read.option("header", "true").csv(f"{out}/csv").count() == counts["rows_kept"]


def test_line_numbers_survive_file_splits(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    lines = [HEADER_A] + [FILE_A[1].replace("708.00", f"{700 + i % 50}.00") for i in range(400)]
    (folder / "m.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (folder / "n.csv").write_text("\n".join(FILE_B) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = csv_text.read_lines(spark, str(folder))
        got = {(os.path.basename(r.file_path), r.line_no): r.line for r in read.collect()}
        assert read.rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("m.csv", i + 1): line for i, line in enumerate(lines)}
    want.update({("n.csv", i + 1): line for i, line in enumerate(FILE_B)})
    assert got == want


def test_archive_above_two_gigabytes_is_read_by_member(spark, tmp_path):
    """The archive stands at the end of a file with a hole, so it takes no space on disk."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as z:
        for month in range(6):
            z.writestr(f"m{month}.csv", "Year,Origin\n" + f"2008,A{month}\n" * 100)
    (tmp_path / "in put").mkdir()
    with open(tmp_path / "in put" / "large.zip", "wb") as f:
        f.seek(5 << 29)
        f.write(data.getvalue())
    members = archives.folder_members(spark, str(tmp_path))
    assert (members.count(), members.rdd.getNumPartitions()) == (6, 6)
    found = archives.parsed_folder(spark, str(tmp_path)).groupBy("member", "Origin").count().collect()
    assert {(r.member, r.Origin, r["count"]) for r in found} == {(f"m{m}.csv", f"A{m}", 100) for m in range(6)}
