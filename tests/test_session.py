"""Session settings and shared work folders."""

from __future__ import annotations

import time

from martflow.session import RECOMMENDED_CONF, configure, shared_root, shuffles_released, table_path, work_dir


def test_work_dirs_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/martflow/job/") and b.startswith(f"{root}/martflow/job/")


def test_configure_applies_the_settings(spark):
    configure(spark)
    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value


def test_shuffle_files_are_removed_after_each_query(spark, tmp_path):
    store = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> int:
        return sum(f.getName().startswith("shuffle_") for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(store.getAllFiles()))

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, files = spark.conf.get(setting), shuffle_files()
    with shuffles_released(spark):
        spark.range(1000).repartition(2, "id").write.parquet(str(tmp_path / "rows"))
    for _ in range(100):  # the files are removed in the background
        if shuffle_files() <= files:
            break
        time.sleep(0.1)
    assert shuffle_files() <= files and spark.conf.get(setting) == before


def test_table_path():
    assert table_path("/data/tables/", "events") == "/data/tables/events.parquet"
