"""The command-line runner finds every job and nothing else."""

from riskloom.__main__ import jobs, main


def test_jobs_are_the_plan_functions():
    found = jobs()
    for name in ("features_1m", "train_boosted", "stream_features", "score_requests_batch", "drift_score"):
        assert name in found
    assert "artifact_path" not in found and "boosted_artifacts" not in found


def test_runs_a_job_and_writes_it(spark, sf0001, scratch):
    main(["request_rates", sf0001, "--output", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0
