import os


from dxspark.session import checkpoint_root, run_folder
from dxspark.sources.fs import exists, new_version, newest


def test_checkpoint_root_uses_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()


def test_run_folders_are_new_and_under_the_root(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    root = checkpoint_root(spark).replace("file:", "")
    assert a.replace("file:", "").startswith(root)
    assert os.path.isdir(a.replace("file:", ""))


def test_only_complete_versions_are_read(spark, tmp_path):
    root = str(tmp_path / "saves")
    assert newest(spark, root) is None
    first = new_version(root)
    spark.range(1).write.parquet(first)
    (tmp_path / "saves" / "version=99999999999999999999-cut").mkdir()
    assert newest(spark, root).endswith(first.rsplit("/", 1)[1])
    assert exists(spark, first)
