"""Incident history, feature drift and patrol plans against reference SQL."""

import datetime

import pytest

from sparkfit.plans import stations
from tests.compare import assert_same
from tests.conftest import data_root, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", [
    (stations.rebuild_prior_incidents, stations.REBUILD_PRIOR_INCIDENTS_SQL, ["table_name", "obs_id"]),
    (stations.feature_drift, stations.FEATURE_DRIFT_SQL, ["month", "feature"]),
    (stations.daily_patrol_plan, stations.DAILY_PATROL_PLAN_SQL, ["model", "day"])])
def test_station_jobs_equal_sql(spark, folder, job, sql, key):
    data_dir = f"{data_root()}/{folder}"
    want = duck(data_dir).sql(sql).df()
    if "day" in want:
        want["day"] = want["day"].dt.date.astype(object)
    assert_same(job(spark, data_dir), want, key)


def test_history_counts_the_ends_of_its_thirty_days(spark):
    start = datetime.datetime(2024, 3, 1)
    hours = lambda n: start + datetime.timedelta(hours=n)
    rows = [(1, 5, hours(0), hours(1), 1), (2, 5, hours(0), hours(720), 1), (3, 5, hours(0), hours(721), 1), (4, 5, hours(0), None, 1),
            (5, 5, hours(720), hours(720), 0), (6, 5, hours(721), hours(721), 0), (7, 6, hours(720), hours(720), 1), (8, None, hours(5), hours(5), 1),
            (9, 5, None, hours(5), None), (10, 5, hours(1), hours(-1), 0)]
    observed = spark.createDataFrame(rows, "obs_id long, station_id int, window_start timestamp_ntz, recorded_at timestamp_ntz, Crime int")
    got = {r["obs_id"]: (r["known_prior"], r["late_prior"]) for r in stations.with_prior_incidents(observed).collect()}
    assert got == {**{i: (0, 0) for i in range(1, 11)}, 5: (2, 1), 10: (1, 2)}


def test_patrol_plan_is_written(spark, tmp_path):
    report = stations.daily_patrol_plan(spark, f"{data_root()}/sf0.001", str(tmp_path / "plan"))
    plan = spark.read.parquet(str(tmp_path / "plan"))
    assert plan.columns == ["model", "day", "rank", "station_id", "hour"]
    assert plan.count() == sum(r["patrols"] for r in report.collect())
