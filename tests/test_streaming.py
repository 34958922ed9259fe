"""Streaming jobs: results equal the batch jobs, and a restart neither loses nor repeats rows."""

import tempfile

import numpy as np
from sparkfit.plans import kernels as K
from sparkfit.streaming import jobs as S
from sparkfit.sources.tables import read_table
from tests.conftest import duck


def _split(spark, df, parts: int, folder: str, name: str) -> list[str]:
    """Write ``df`` as ``parts`` separate Parquet files, ordered by row position, to simulate arrival."""
    pdf = df.toPandas()
    paths = []
    for i, chunk in enumerate(np.array_split(np.arange(len(pdf)), parts)):
        path = f"{folder}/{name}-{i}.parquet"
        pdf.iloc[chunk].to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        paths.append(path)
    return paths


def test_scoring_stream_survives_a_restart(spark, sf001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-") + "/run"
    test = read_table(spark, sf001, "kernel_test")
    staging = tempfile.mkdtemp(prefix="stream-stage-")
    paths = _split(spark, test, 3, staging, "part")
    import shutil
    for p in paths[:2]:
        shutil.copy(p, src)
    kernel = K.known_kernels(K.stored_models(spark, sf001))[1]
    protos = read_table(spark, sf001, "svm_prototypes")
    first = S.score_kernel_stream(spark, (src, "*.parquet"), protos, kernel, 1, out, max_files_per_trigger=1).count()
    shutil.copy(paths[2], src)
    final = S.score_kernel_stream(spark, (src, "*.parquet"), protos, kernel, 1, out, max_files_per_trigger=1)
    got = final.toPandas().sort_values("row_id").reset_index(drop=True)
    want = K.decision_scores(spark, sf001, [1]).toPandas().sort_values("row_id").reset_index(drop=True)
    assert 0 < first < len(got)
    assert got["row_id"].is_unique and list(got["row_id"]) == list(want["row_id"])
    assert np.allclose(got["score"], want["score"], rtol=1e-12, atol=1e-12)


def test_validation_stream_counts_equal_batch_counts(spark, odd):
    src = tempfile.mkdtemp(prefix="stream-src-")
    _split(spark, read_table(spark, odd, "crime_train"), 4, src, "crime")
    out = tempfile.mkdtemp(prefix="stream-out-") + "/run"
    got = S.validate_crime_stream(spark, (src, "*.parquet"), out, max_files_per_trigger=1).toPandas()
    want = duck(odd).sql(S.STREAM_VALIDATE_CRIME_ROWS_SQL).df()
    got = got.sort_values("day").reset_index(drop=True)
    want = want.sort_values("day").reset_index(drop=True)
    assert list(got["usable"]) == list(want["usable"])
    assert list(got["quarantined"]) == list(want["quarantined"])


def test_streams_read_tables_stored_as_folders(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-tables-")
    for name in ("kernel_test", "scored_rows", "crime_train", "crime_test", "svm_models", "svm_prototypes"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (S.stream_score_kernel_rows, S.stream_validate_crime_rows, S.stream_model_metrics):
        one, many = (job(spark, d).toPandas() for d in (sf001, folder))
        key = one.columns[0]
        one, many = (x.sort_values(key).reset_index(drop=True) for x in (one, many))
        assert len(one) and list(one[key]) == list(many[key])
        for c in one.columns[1:]:
            assert np.allclose(one[c].astype(float), many[c].astype(float), rtol=1e-9), c
