
from dxspark.cli import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    for expected in ["model_scorecard", "prepare_dataset", "score_stream", "replay_early_stopping", "document_features"]:
        assert expected in names
    assert all(not n.startswith("_") for n in names)


def test_list_command(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "model_scorecard" in out and "train_with_early_stopping" in out


def test_run_command_writes_parquet(spark, sf0001, tmp_path):
    target = str(tmp_path / "scorecard")
    assert main(["run", "model_scorecard", sf0001, "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0


def test_unknown_job(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2


def test_jobs_take_their_parameters(spark, sf0001, tmp_path):
    target = str(tmp_path / "sweep")
    assert main(["run", "tune_threshold", sf0001, "--set", "model_id=2", "--set", "thresholds=[0.2,0.6]", "--out", target]) == 0
    assert {(r["model_id"], r["threshold"]) for r in spark.read.parquet(target).collect()} == {(2, 0.2), (2, 0.6)}
