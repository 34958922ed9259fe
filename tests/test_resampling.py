"""Kernel matrices made from raw observations."""

import pytest
from pyspark.sql import functions as F

from sparkfit.plans import resampling
from sparkfit.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matrices_equal_sql_and_are_written_with_their_copies(spark, folder, tmp_path):
    data_dir, out_dir = f"{data_root()}/{folder}", str(tmp_path / "out")
    got = resampling.prepare_kernel_matrices(spark, data_dir, out_dir)
    assert_same(got, duck(data_dir).sql(resampling.PREPARE_KERNEL_MATRICES_SQL).df(), ["matrix", "obs_id"], rel=1e-7)
    for name in ("train", "test"):
        copies = {r["obs_id"]: r["copies"] for r in got.where(F.col("matrix") == name).collect()}
        written = read_table(spark, out_dir, f"kernel_{name}")
        assert {r["row_id"]: r["count"] for r in written.groupBy("row_id").count().collect()} == copies
        balance = {r["Crime"]: r["count"] for r in written.groupBy("Crime").count().collect()}
        assert set(balance) == ({-1, 1} if name == "train" else {0, 1}) and len(set(balance.values())) == 1


@pytest.mark.parametrize("rare", [0, 1])
def test_either_class_may_be_the_rarer(spark, rare, tmp_path):
    def table(first, n):
        rows = [(i, i % 24, float(i), 2.0, 50.0 + i % 7, 0.0, 1, i % 3, rare if i % 4 == 0 else 1 - rare) for i in range(first, first + n)]
        return spark.createDataFrame(rows + [(first - 1, 0, 9999999.0, 1.0, 1.0, 0.0, 1, 1, rare)] + rows[:3],
                                     "obs_id long, hour int, ridership double, exits double, temp_f double, precip_in double, officers int, prior_30d int, Crime int")

    got = resampling.kernel_matrices(table(-20, 80), table(100, 40), str(tmp_path / "out"))
    sums = {(r["matrix"], r["Crime"]): (r["rows"], r["copies"]) for r in got.groupBy("matrix", "Crime").agg(F.count("*").alias("rows"), F.sum("copies").alias("copies")).collect()}
    sign = 2 * rare - 1
    assert sums == {("train", sign): (20, 60), ("train", -sign): (60, 60), ("test", rare): (10, 10), ("test", 1 - rare): (10, 10)}
    assert got.where("exits_z <> 0 OR precip_z <> 0 OR officers_z <> 0").isEmpty()


def test_a_missing_class_is_an_error(spark, tmp_path):
    train, test = (read_table(spark, f"{data_root()}/sf0.001", name) for name in ("crime_train", "crime_test"))
    with pytest.raises(ValueError, match="both classes"):
        resampling.kernel_matrices(train, test.withColumn("Crime", F.lit(1)), str(tmp_path / "out"))
