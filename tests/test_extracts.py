"""Column extracts driven by a JSON request."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException

from martflow.plans import extracts
from martflow.session import work_dir
from tests.conftest import rows

AS_OF = "20250701000000"


@pytest.fixture()
def staged(spark):
    path = work_dir(spark, "test_extract_src")
    spark.createDataFrame([(" m1 ", "v1", "/Main"), (None, "", "/intro")],
                          "mbr_id string, vstr_id string, page_id string").write.orc(path)
    return path


def request(path, columns):
    return json.dumps({"year": "2025", "month": "06", "day": "15", "path": path, "columns": columns})


def test_csv_extract_names_order_and_round_trip(spark, staged):
    target = work_dir(spark, "test_extract_csv")
    names = extracts.extract_columns_csv(spark, request(staged, ["PAGE_ID", "Mbr_Id"]), target, AS_OF)
    assert names == ["page_id", "mbr_id", "ld_dttm", "mart_upd_dttm"]
    assert sorted(rows(extracts.read_csv_back(spark, target, names)), key=str) == sorted(
        [("/Main", "m1", AS_OF, AS_OF), ("/intro", None, AS_OF, AS_OF)], key=str)


def test_empty_column_list_gives_audit_columns_only(spark, staged):
    target = work_dir(spark, "test_extract_empty")
    names = extracts.extract_columns_csv(spark, request(staged, []), target, AS_OF)
    assert names == ["ld_dttm", "mart_upd_dttm"]
    assert rows(extracts.read_csv_back(spark, target, names)) == [(AS_OF, AS_OF)] * 2


def test_unknown_name_fails_before_writing(spark, staged):
    target = work_dir(spark, "test_extract_bad")
    with pytest.raises(ValueError):
        extracts.extract_columns_csv(spark, request(staged, ["mbr_id", "nope"]), target, AS_OF)
    assert not os.path.exists(target.replace("file:", ""))


def test_bad_requests_are_rejected():
    with pytest.raises(ValueError):
        extracts.parse_request('["not", "an", "object"]')
    with pytest.raises(ValueError):
        extracts.parse_request('{"columns": "MBR_ID"}')
    assert extracts.parse_request('{"year": 2025, "month": "6", "day": "1"}').date.isoformat() == "2025-06-01"


def test_partition_extract_reads_only_its_folder(spark, tmp_path):
    root = str(tmp_path / "visits")
    for day, ch, who in [("2025/06/15", "01", "a"), ("2025/06/15", "02", "b"), ("2025/06/16", "01", "c")]:
        spark.createDataFrame([(f"m_{who}", f"d_{who}", "Y")], "MBR_ID string, dvc_id string, new_vst_yn string") \
            .write.orc(f"{root}/{day}/poc_fg_cd={ch}")
    target = str(tmp_path / "out")
    names = extracts.extract_partition_orc(spark, request(root, ["dvc_id", "mbr_id"]), target, "01", AS_OF)
    assert names == ["dvc_id", "MBR_ID", "ld_dttm", "mart_upd_dttm"]
    assert rows(spark.read.orc(target)) == [("d_a", "m_a", AS_OF, AS_OF)]
    names = extracts.extract_partition_orc(spark, request(root, ["POC_FG_CD", "base_dt"]), target, "02", AS_OF)
    assert names[:2] == ["poc_fg_cd", "base_dt"]
    assert rows(spark.read.orc(target)) == [("02", "20250615", AS_OF, AS_OF)]
    with pytest.raises(AnalysisException):
        extracts.extract_partition_orc(spark, request(f"{root}/nowhere", ["dvc_id"]), target, "01", AS_OF)


def test_literal_columns(spark):
    df = spark.createDataFrame([("x",), ("y",)], "a string")
    got = extracts.literal_columns(df, ["MBR_ID", "DVC_ID"], AS_OF)
    assert got.columns == ["MBR_ID", "DVC_ID", "ld_dttm", "mart_upd_dttm"]
    assert rows(got) == [("MBR_ID", "DVC_ID", AS_OF, AS_OF)] * 2
