"""Loading downloads of which some are damaged. All files are made up for the test."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridtally.sources.downloads import load_downloads
from gridtally.sources.schemas import METER_READINGS

AT = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)


def table(values, **changed):
    columns = {"site_id": pa.array([1] * len(values), pa.int64()), "start_time": pa.array([AT] * len(values), pa.timestamp("us", "UTC")),
               "type": pa.array(["gas"] * len(values), pa.string()), "value": pa.array(values, pa.float64()),
               "fetched_at": pa.array([AT] * len(values), pa.timestamp("us", "UTC"))}
    return pa.table({name: column for name, column in {**columns, **changed}.items() if column is not None})


def test_good_files_are_taken_whole_and_bad_ones_listed(spark, scratch):
    folder = Path(scratch) / "new"
    (folder / "more").mkdir(parents=True)
    files = {
        "a": table([1.0, None, 1.0]), "more/b": table([2.0]).select(["value", "type", "site_id", "fetched_at", "start_time"]),
        "empty": table([]), "extra": table([3.0], note=pa.array(["x"])), "whole numbers": table([4.0], value=pa.array([4])),
        "text": table([5.0], value=pa.array(["5.0"])), "no type": table([6.0], type=None),
    }
    for name, rows in files.items():
        pq.write_table(rows, folder / f"{name}.parquet")
    pq.write_table(table([7.0] * 500), folder / "cut.parquet")
    whole = (folder / "cut.parquet").read_bytes()
    (folder / "cut.parquet").write_bytes(whole[:len(whole) // 2])
    # The footer is whole, but a page of data is not.
    (folder / "overwritten.parquet").write_bytes(whole[:4] + b"\xff" * 60 + whole[64:])
    (folder / "nothing.parquet").write_bytes(b"")  # passed over

    for _ in range(2):  # loading again gives the same table
        found = load_downloads(spark, str(folder), METER_READINGS, f"{scratch}/out").collect()
        got = {Path(r.file).name.replace("%20", " ").removesuffix(".parquet"): (r.loaded, r.reason, r.rows) for r in found}
        assert got == {
            "a": (True, None, 3), "b": (True, None, 1), "empty": (True, None, 0), "extra": (True, None, 1),
            "whole numbers": (True, None, 1), "text": (False, "wrong type", 0), "no type": (False, "missing column", 0),
            "cut": (False, "unreadable", 0), "overwritten": (False, "unreadable", 0)}
        rows = spark.read.parquet(f"{scratch}/out/rows")
        assert rows.columns == METER_READINGS.names
        assert Counter(r.value for r in rows.collect()) == Counter([1.0, None, 1.0, 2.0, 3.0, 4.0])
