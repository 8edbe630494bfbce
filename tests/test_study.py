"""Jobs that write tables, reports and CSV copies, and what a second run leaves."""

import datetime as dt
from pathlib import Path

import pytest

from gridtally.plans import  ingest
from gridtally.session import job_dir
from gridtally.sources.schemas import EXPORT_STATEMENTS, SITES
from gridtally.sources.sinks import write_csv
from tests.compare import diff, rows_of_spark


def test_ingest_writes_clean_and_quarantined_rows(spark, smoke_dir):
    for write, table in ((ingest.write_solar_readings, "solar_readings"),
                         (ingest.write_meter_readings, "meter_readings")):
        write(spark, smoke_dir)
        assert write(spark, smoke_dir).count() > 0
        bad = spark.read.parquet(f"{job_dir(spark, table, smoke_dir)}/quarantine")
        assert bad.count() > 0 and bad.where("reason IS NULL").count() == 0


def test_statement_files(spark, scratch):
    sites = spark.createDataFrame([(1, "0", "A", "R01", "UTC", None, 4.0, True)], SITES)
    # Made-up statement lines for the test, with deliberately awkward notes.
    notes = ['a, "b" \\ c\nd', "  été \\", None, '"']
    stated = spark.createDataFrame(
        [(i, 1, dt.date(2025, 3, 1), 1.5, dt.datetime(2025, 4, 1, 2, 3, 4, 567), note)
         for i, note in enumerate(notes)], EXPORT_STATEMENTS)
    stated.unionByName(stated.limit(1)).write.csv(
        f"{scratch}/csv", header=True, quoteAll=True, escape='"', emptyValue="", nullValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    with open(f"{scratch}/csv/more.csv", "w") as more:
        more.write("statement_id,site_id,month,value,issued_at,note\n"
                   "10,1,2025-03-02,1,,\n11,1,2025-03-01,-1,,\n12,2,2025-03-01,1,,\n"
                   "13,1,2025-03-01,much,,\n14,1,2025-03-01,,,\n")
    got = ingest.write_statements(spark, f"{scratch}/csv", sites, f"{scratch}/out")
    assert rows_of_spark(got.where("statement_id < 10").orderBy("statement_id")) == rows_of_spark(stated)
    assert [r[0] for r in got.where("statement_id >= 10").collect()] == [14]
    reasons = {r["statement_id"]: r["reason"]
               for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert reasons == {"10": "month not on its first day", "11": "negative value",
                       "12": "unknown site", "13": "value does not fit its type"}


def test_csv_copies_are_compressed(spark, scratch):
    write_csv(spark.range(5000).selectExpr("id", "id / 7 AS share"), f"{scratch}/csv", ["id"])
    parts = list(Path(f"{scratch}/csv").glob("part-*"))
    assert parts and all(part.name.endswith(".csv.gz") for part in parts)
    assert spark.read.csv(f"{scratch}/csv", header=True).columns == ["id", "share"]
