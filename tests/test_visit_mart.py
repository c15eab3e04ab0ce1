"""Publishing the daily visit mart and erasing members, with reruns and stops. All ids are made up."""

from __future__ import annotations

import datetime as _dt
import hashlib
from pathlib import Path

import pytest
from martflow.plans import erasure, theme_mart
from martflow.sources.sinks import ensure_partitioned_table, register_partitions, replace_days


def line(time: str, visitor: str, member: str = "\\N", session: str = "1") -> str:
    return "\t".join([time, visitor, "6.0", "A", "model", member, session, "net"])


def day(n: int) -> _dt.date:
    return _dt.date(2025, 6, n)


def files(root: Path) -> dict[str, str]:
    return {str(f.relative_to(root)): hashlib.md5(f.read_bytes()).hexdigest() for f in root.rglob("*") if f.is_file()}


MEMBERS = {"20250601": ["m1", "m1", "m2", None], "20250602": ["m2", None, "M1"], "20250603": ["m1"]}


class Stop(Exception):
    """Stands for a run that is ended from outside."""


@pytest.fixture
def mart(spark, tmp_path):
    table, root = f"erasure_{tmp_path.name}", str(tmp_path / "mart")
    ensure_partitioned_table(spark, table, theme_mart.MART_SCHEMA, root)
    made = [(m, "v", "t", "Y", "N", "0", "0", 1, d) for d, members in MEMBERS.items() for m in members]
    replace_days(spark.createDataFrame(made, theme_mart.MART_SCHEMA), root, list(MEMBERS))
    register_partitions(spark, table, {d: f"{root}/base_dt={d}" for d in MEMBERS})
    yield table, root
    spark.sql(f"DROP TABLE {table}")


@pytest.mark.parametrize("stop_at", range(4))
def test_erasure_can_stop_anywhere(spark, mart, tmp_path, monkeypatch, stop_at):
    table, root = mart
    untouched = files(Path(root, "base_dt=20250602"))
    listed = spark.createDataFrame([("m1",), (None,), ("m1",), ("unknown",)], "mbr_id string")
    run = lambda ids: erasure.erase_members(spark, table, root, ids, str(tmp_path / "plan"))
    if stop_at:
        # Stop between the two parts of the plan, before the days are replaced, or right after that.
        real = erasure.replace_days

        def stopping(*args):
            if stop_at == 3:
                real(*args)
            raise Stop

        if stop_at == 1:
            create = spark.createDataFrame
            monkeypatch.setattr(spark, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(Stop) if a[1] == erasure.DAYS_SCHEMA else create(*a, **k))
        else:
            monkeypatch.setattr(erasure, "replace_days", stopping)
        with pytest.raises(Stop):
            run(listed)
        monkeypatch.undo()
    # The next run is even given another list first.
    if stop_at == 2:
        assert run(listed.where("false")) == ["20250601", "20250603"]
    run(listed)
    left = theme_mart.read_mart(spark, table)
    assert sorted((r.base_dt, r.mbr_id or "") for r in left.collect()) == [("20250601", ""), ("20250601", "m2"), ("20250602", ""), ("20250602", "M1"), ("20250602", "m2")]
    assert files(Path(root, "base_dt=20250602")) == untouched
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 3
    for folder in (root, str(tmp_path / "plan")):
        reader = spark.read.option("recursiveFileLookup", "true").schema("mbr_id string")
        held = reader.orc(folder) if folder == root else reader.parquet(folder)
        assert held.where("mbr_id = 'm1'").count() == 0
    assert run(listed) == []
