"""Typed meter rows against a plain reading of the cells."""

import math
import struct

import duckdb
import pytest

from affinis.functions.binary import big_endian_double
from affinis.plans.meter_jobs import meter_readings


def test_doubles_are_read_exactly(spark):
    numbers = [0.0, -0.0, 1.0, -1.5, 0.1, math.pi * 1e200, 5e-324, 2.2250738585072014e-308, 1.7976931348623157e308, math.inf, -math.inf, math.nan]
    cells = [struct.pack(">d", x) for x in numbers]
    rows = spark.createDataFrame([(k, bytearray(c)) for k, c in enumerate([*cells, b"", b"1234"])] + [(99, None)], "k int, c binary")
    got = [r["x"] for r in rows.select("k", big_endian_double(rows["c"]).alias("x")).orderBy("k").collect()]
    assert [struct.pack(">d", x) for x in got[:-4]] == cells[:-1]
    assert math.isnan(got[-4]) and got[-3:] == [None] * 3


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_newest_cells_by_row(spark, request, folder):
    data = request.getfixturevalue(folder)
    cells = duckdb.sql(f"SELECT row_key, family || ':' || qualifier, version, value FROM '{data}/meter_cells.parquet'").fetchall()
    newest = {}
    for key, name, version, value in cells:
        row = newest.setdefault(key, {})
        if name is not None and version is not None:
            row[name] = max(row.get(name, (-1, b"")), (version, value or b""))
    want = {}
    for key, row in newest.items():
        first, second = (row.get(f"DATA:meterID-{k}", (0, b""))[1] for k in (1, 2))
        want[key] = tuple(struct.unpack(">d", v)[0] if len(v) == 8 else None for v in (first, second))
    got = {r["row_key"]: (r["meter_1"], r["meter_2"]) for r in meter_readings(spark, data).collect()}
    assert got == want
