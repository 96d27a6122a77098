"""Warehouse jobs: checks of references and writing to folders that exist."""

from datetime import date, datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from affinis.plans import warehouse_jobs as jobs
from affinis.sources.tables import SCHEMAS, read_table
from comparison import rows_of, sql_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reference_audit_matches_sql(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    got = rows_of(jobs.warehouse_reference_audit(spark, data, str(tmp_path / "missing")))
    assert len(got) == 8 and got == sql_rows(data, jobs.WAREHOUSE_REFERENCE_AUDIT_SQL)
    missing = spark.read.parquet(str(tmp_path / "missing"))
    assert missing.count() == sum(r[5] for r in got)


def test_error_mode_refuses_an_existing_folder(spark, odd, tmp_path):
    path = str(tmp_path / "ratings")
    once = jobs.append_ratings_parquet(spark, odd, path, "error").count()
    with pytest.raises(AnalysisException):
        jobs.append_ratings_parquet(spark, odd, path, "error")
    assert spark.read.parquet(path).count() == once
    assert jobs.append_ratings_parquet(spark, odd, path).count() == 2 * once


def test_rebuilt_partition_holds_distinct_rows_and_is_found_by_time(spark, tmp_path):
    noon = int(datetime(2025, 6, 1, 12, tzinfo=timezone.utc).timestamp())
    when, day = datetime(2025, 6, 2, tzinfo=timezone.utc), date(2025, 6, 2)
    times = [noon - 1, noon, noon, noon + 3599, noon + 3600, noon + 86400, -1]  # made-up ratings
    rows = [(1, 2, rating, at, when, channel, day) for at in times for channel in ("app", "web", None) for rating in (4.0, None)]
    spark.createDataFrame(rows, SCHEMAS["ratings"]).coalesce(1).write.parquet(f"{tmp_path}/ratings.parquet")
    table = jobs.overwrite_rating_partition(spark, str(tmp_path))
    assert table.count() == len(rows) - 2
    assert rows_of(table) == sql_rows(str(tmp_path), jobs.OVERWRITE_RATING_PARTITION_SQL)
    ratings = jobs.with_event_partitions(read_table(spark, str(tmp_path), "ratings"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = ratings.where(jobs.in_event_partition("app", "2025-06-01", 12))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert f"GreaterThanOrEqual(rated_at,{noon})" in plan and f"LessThan(rated_at,{noon + 3600})" in plan
