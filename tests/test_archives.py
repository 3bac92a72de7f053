"""Archive parsing and loading against a plain-Python reading of the same lines."""

import csv
import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from farelens.plans import ingest
from farelens.schemas import ARCHIVE_LINES
from farelens.sources import archives as AR
from farelens.sources import fare_table as FT

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def lines_df(spark, archives):
    """archives: {archive: [(member, [line, ...]), ...]} -> archive_lines rows."""
    rows = []
    for archive, members in archives.items():
        for member_no, (member, lines) in enumerate(members, start=1):
            for line_no, line in enumerate(lines, start=1):
                rows.append((archive, member, member_no, line_no, line))
    return spark.createDataFrame(rows, ARCHIVE_LINES)


def brute_force(rows):
    """Read archive_lines rows the slow way: returns (fare rows, {archive: failed?})."""
    by_archive = {}
    for a, m, mno, lno, line in rows:
        by_archive.setdefault(a, []).append((mno, m, lno, line))
    out, failed = [], {}
    for a, items in by_archive.items():
        csv_nos = sorted({mno for mno, m, _, _ in items if m.lower().endswith(".csv")})
        if not csv_nos:
            failed[a] = True
            continue
        body = sorted((lno, line) for mno, _, lno, line in items if mno == csv_nos[0])
        header = next(csv.reader([body[0][1]]))
        pos = {}
        for target, aliases in AR.HEADER_ALIASES.items():
            pos[target] = next((header.index(x) for x in aliases if x in header), None)
        if any(pos[t] is None for t in AR.TARGETS if t != "airline_id"):
            failed[a] = True
            continue
        parsed, bad = [], False
        for _, line in body[1:]:
            fields = next(csv.reader([line])) if line else [""]
            if len(fields) != len(header):
                bad = True
                break
            rec = {}
            for t in AR.TARGETS:
                text = fields[pos[t]] if pos[t] is not None else ""
                if text == "":
                    rec[t] = None
                elif t in AR.INTEGER_TARGETS:
                    try:
                        v = float(text)
                    except ValueError:
                        bad = True
                        break
                    if v != int(v):
                        bad = True
                        break
                    rec[t] = int(v)
                elif t == "mkt_fare_usd":
                    try:
                        rec[t] = float(text)
                    except ValueError:
                        bad = True
                        break
                else:
                    rec[t] = text
            if bad:
                break
            parsed.append(rec)
        failed[a] = bad
        if not bad:
            for r in parsed:
                fare, pax = r["mkt_fare_usd"], r["passengers"]
                if fare is not None and not math.isnan(fare) and fare > 0 and pax is not None and pax > 0:
                    out.append(tuple(r[c] for c in AR.FARE_COLUMNS[:-1]))
    return sorted(out, key=repr), failed


# Made-up archives covering drifting headers and the damage modes the loader must survive.
CASES = {
    "market_fares_2024_q1_vol1.zip": [("a.csv", [
        "Year,Quarter,Origin,Dest,AirlineID,UniqueCarrier,MktFare,Passengers,Distance",
        "2024,1,JFK,LAX,19805,AA,250.50,1,2475",
        "2024,1,LAX,JFK,,NA,99.99,2,2475",
    ])],
    "market_fares_2024_q2_vol1.zip": [("b.csv", [
        "PASSENGERS,ItinFare,DEST,ORIGIN,MktFare,YEAR,QUARTER,Carrier,MKT_DISTANCE,",
        '1.00,300,"lax","jfk",,2024,2,"B6",2475.00,',
        "3,120,SFO,ORD,110.25,2024,2,UA,1846,",
    ])],
    "market_fares_2024_q3_vol1.zip": [("README.TXT", ["notes", "more notes"]), ("DATA.CSV", [
        "Year,Quarter,Origin,OriginDest,OpCarrier,MktFare,Passengers,MktDistance",
        "2024,3,BOS,SEA,AS,0,1,2496",
        "2024,3,BOS,SEA,AS,310.00,0,2496",
        "2024,3,BOS,SEA,AS,NaN,1,2496",
        "2024,3,BOS,SEA,AS,310.00,2,2496",
    ])],
    "market_fares_2024_q4_vol1.zip": [("readme.txt", ["no data here"])],
    "market_fares_2025_q1_vol1.zip": [("c.csv", [
        "Year,Quarter,Origin,Dest,UniqueCarrier,Passengers,Distance",
        "2025,1,JFK,LAX,AA,1,2475",
    ])],
    "market_fares_2025_q2_vol1.zip": [("d.csv", [
        "Year,Quarter,Origin,Dest,UniqueCarrier,MktFare,Passengers,Distance",
        "2025,2,JFK,LAX,AA,100,1,2475",
        "2025,2,JFK,LA",
        "\x00\x00 binary junk after a broken block",
    ])],
    "market_fares_2025_q3_vol1.zip": [("e.csv", [
        "Year,Quarter,Origin,Dest,UniqueCarrier,MktFare,Passengers,Distance",
        "2025,3,JFK,LAX,AA,100,1.5,2475",
    ])],
}


def test_small_archives_match_brute_force(spark):
    lines = lines_df(spark, CASES)
    rows, report = AR.archive_fares(lines, AS_OF)
    got = sorted((tuple(r)[:-1] for r in rows.collect()), key=repr)
    raw = [tuple(r) for r in lines.collect()]
    expected, failed = brute_force(raw)
    assert got == expected
    status = {r.archive: r for r in report.collect()}
    assert {a: s.error is not None for a, s in status.items()} == failed
    assert status["market_fares_2024_q4_vol1.zip"].error == "no CSV member"
    assert "mkt_fare_usd" in status["market_fares_2025_q1_vol1.zip"].error
    assert status["market_fares_2025_q2_vol1.zip"].rows == 0
    assert sum(s.rows for s in status.values()) == len(got)
    # MktFare wins over ItinFare even where it is empty; text stays as written.
    q2 = [r for r in rows.collect() if r.quarter == 2]
    assert [(r.origin, r.mkt_fare_usd) for r in q2] == [("ORD", 110.25)]
    q1 = sorted((r.carrier, r.airline_id) for r in rows.collect() if r.quarter == 1)
    assert q1 == [("AA", 19805), ("NA", None)]


def test_header_resolution(spark):
    heads = AR.resolve_headers(lines_df(spark, CASES))
    got = {(r.archive, r.target): (r.source_header, r.position) for r in heads.collect()}
    assert got[("market_fares_2024_q2_vol1.zip", "mkt_fare_usd")] == ("MktFare", 5)
    assert got[("market_fares_2024_q2_vol1.zip", "airline_id")] == (None, None)
    assert got[("market_fares_2024_q3_vol1.zip", "dest")] == ("OriginDest", 4)
    assert not any(a == "market_fares_2024_q4_vol1.zip" for a, _ in got)
    assert len(got) == 9 * 6


def test_real_archives_match_brute_force(spark, data_dir):
    from farelens.sources.tables import read_table

    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "archive_lines")
    rows, report = AR.archive_fares(lines, AS_OF)
    expected, failed = brute_force([tuple(r) for r in lines.collect()])
    assert sorted((tuple(r)[:-1] for r in rows.collect()), key=repr) == expected
    assert {r.archive: r.error is not None for r in report.collect()} == failed


def test_period_selection(spark):
    lines = AR.select_archives(lines_df(spark, CASES), year=2024, quarters=[1, 3])
    assert sorted(r.archive for r in lines.select("archive").distinct().collect()) == [
        "market_fares_2024_q1_vol1.zip", "market_fares_2024_q3_vol1.zip"]


def test_load_appends_reports_and_fails_after_writing(spark, scratch):
    lines = lines_df(spark, CASES)
    table, reports = f"{scratch}/fares", f"{scratch}/reports"
    with pytest.raises(ingest.FareLoadError) as err:
        ingest.load_archives(spark, lines, table, reports, AS_OF)
    assert "market_fares_2024_q4_vol1.zip" in str(err.value)
    loaded = FT.read_fare_table(spark, table)
    assert loaded.columns == AR.FARE_COLUMNS
    assert dict(loaded.dtypes)["year"] == "bigint"
    rows, _ = AR.archive_fares(lines, AS_OF)
    assert loaded.count() == rows.count() > 0


def test_reload_replaces_only_touched_quarters(spark, scratch):
    from farelens.schemas import FARES_HISTORICAL

    table = f"{scratch}/fares"
    # Rows made up for the test: the table as it stood before the reload.
    old = [
        (2024, 1, "X", "Y", 1, "AA", 10.0, 1, 1, AS_OF),  # replaced: quarter reloaded
        (2024, 1, "X", "Y", 1, "AA", 10.0, 1, 1, AS_OF),  # replaced, with its repeat
        (2023, 4, "X", "Y", 1, "AA", 10.0, 1, 1, AS_OF),  # untouched
        (None, None, "X", "Y", 1, "AA", 10.0, 1, 1, AS_OF),  # untouched null quarter
    ]
    FT.append_fares(spark.createDataFrame(old, FARES_HISTORICAL), table)
    lines = lines_df(spark, {k: CASES[k] for k in ["market_fares_2024_q1_vol1.zip", "market_fares_2024_q4_vol1.zip"]})
    later = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    for _ in range(2):
        ingest.reload_quarters(spark, lines, table, f"{scratch}/reports", later)
        after = FT.read_fare_table(spark, table).select(
            "year", "quarter", (F.col("loaded_at") == F.lit(later)).alias("new")
        )
        keys = sorted((tuple(r) for r in after.collect()), key=repr)
        expected = [(2024, 1, True), (2024, 1, True), (2023, 4, False), (None, None, False)]
        assert keys == sorted(expected, key=repr)


def test_new_archives_load_once_across_runs_and_crashes(spark, scratch):
    table, ledger = f"{scratch}/fares", f"{scratch}/ledger"
    first = {k: CASES[k] for k in ["market_fares_2024_q1_vol1.zip", "market_fares_2024_q4_vol1.zip"]}
    r1 = ingest.load_new_archives(spark, lines_df(spark, first), table, ledger,
                                  dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    assert {r.archive for r in r1.collect()} == set(first)
    # A run that wrote rows but stopped before its ledger entry leaves nothing visible.
    rows, _ = AR.archive_fares(lines_df(spark, {"market_fares_2024_q2_vol1.zip": CASES["market_fares_2024_q2_vol1.zip"]}),
                               AS_OF)
    rows.withColumn("run_id", F.lit("stopped")).write.mode("append").partitionBy("run_id", "year", "quarter").parquet(table)
    everything = lines_df(spark, CASES)
    for day in (2, 3):
        report = ingest.load_new_archives(spark, everything, table, ledger,
                                          dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc))
        failed = {r.archive for r in report.collect() if r.error is not None}
        assert "market_fares_2024_q4_vol1.zip" in failed
    got = ingest.read_new_archive_fares(spark, table, ledger)
    expected, _ = AR.archive_fares(everything, AS_OF)
    assert sorted(tuple(r)[:-1] for r in got.collect()) == sorted(tuple(r)[:-1] for r in expected.collect())
    stamps = {r.archive: r.loaded_at for r in ingest.loaded_archives(spark, ledger).collect()}
    assert stamps["market_fares_2024_q1_vol1.zip"].day == 1
    assert stamps["market_fares_2024_q2_vol1.zip"].day == 2


def test_zip_archives_read_as_lines(spark, scratch):
    import zipfile

    from farelens.sources.zip_archives import read_zip_archives

    folder = f"{scratch}/zips"
    os.makedirs(folder)
    for archive, members in CASES.items():
        with zipfile.ZipFile(f"{folder}/{archive}", "w") as z:
            for member, lines in members:
                z.writestr(member, "\r\n".join(lines) + "\r\n")
    with open(f"{folder}/market_fares_2026_q1_vol1.zip", "wb") as f:
        f.write(b"PK\x03\x04 this archive is cut short")  # made up for the test: a damaged archive
    lines = read_zip_archives(spark, folder)
    expected = lines_df(spark, CASES)
    got = lines.where(F.col("archive") != "market_fares_2026_q1_vol1.zip")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    _, report = AR.archive_fares(lines, AS_OF)
    status = {r.archive: r.error for r in report.collect()}
    assert status["market_fares_2026_q1_vol1.zip"] == "no CSV member"


def test_a_folder_of_zip_archives_loads_and_a_damaged_one_fails_alone(spark, scratch):
    import zipfile

    folder = f"{scratch}/zip files"
    os.makedirs(folder)
    header = "Year,Quarter,Origin,Dest,AirlineID,UniqueCarrier,MktFare,Passengers,Distance"
    # Rows made up for the test.
    text = "\n".join([header, *(f"2024,1,AAA,BBB,7,XX,{100 + i},1,500" for i in range(5000))])
    names = ["market_fares_2024_q1_vol1.zip", "Survey_Market_2024_1.zip", "market_fares_2024_q1_vol2.zip", "Survey_Market_2023_4.zip"]
    for name in names:
        with zipfile.ZipFile(f"{folder}/{name}", "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("readme.txt", "notes")
            z.writestr("fares.csv", text)
    damaged = f"{folder}/{names[2]}"
    content = bytearray(open(damaged, "rb").read())
    middle = len(content) // 2
    content[middle : middle + 40] = bytes(40)  # damage made up for the test, inside the compressed lines
    with open(damaged, "wb") as f:
        f.write(content)

    report = ingest.load_zip_folder(
        spark, folder, f"{scratch}/fares", f"{scratch}/report", AS_OF, year=2024, quarters=[1], fail_on_error=False
    )
    got = {r.archive: (r.year, r.quarter, r.rows, r.error) for r in report.collect()}
    assert got == {
        names[0]: (2024, 1, 5000, None),
        names[1]: (2024, 1, 5000, None),
        names[2]: (2024, 1, 0, "no CSV member"),
    }
    assert spark.read.parquet(f"{scratch}/fares").count() == 10000


@pytest.mark.parametrize("method", ["ZIP_BZIP2", "ZIP_LZMA", "ZIP_DEFLATED"])
def test_damage_in_any_kind_of_compression_fails_one_archive_alone(spark, scratch, method):
    import zipfile

    from farelens.sources.zip_archives import read_zip_archives

    folder = f"{scratch}/zips"
    os.makedirs(folder)
    for name in ("a.zip", "b.zip"):
        with zipfile.ZipFile(f"{folder}/{name}", "w", getattr(zipfile, method)) as z:
            z.writestr("fares.csv", "\n".join(str(i * i) for i in range(20_000)))
    content = bytearray(open(f"{folder}/a.zip", "rb").read())
    for place in (60, len(content) // 2):  # damage made up for the test, inside the compressed lines
        content[place : place + 30] = bytes(30)
    with open(f"{folder}/a.zip", "wb") as f:
        f.write(content)
    counts = {r.archive: r["count"] for r in read_zip_archives(spark, folder).groupBy("archive").count().collect()}
    assert counts == {"a.zip": 1, "b.zip": 20_000}


def test_an_unreadable_file_is_not_taken_for_a_damaged_archive(scratch):
    from farelens.sources import zip_archives

    with pytest.raises(zip_archives.UnreadableFile):
        zip_archives._is_whole(f"{scratch}/absent.zip")
