"""Profiling, code checks, fetched-answer parsing and the quality report."""

from __future__ import annotations

import shutil

import pytest

from fundmart import jobs
from fundmart.plans.oracles import oracle_sql
from fundmart.schemas import RAW_DATASETS
from tests.compare import assert_same_rows

CHECKED = [
    "profile_shape",
    "profile_nulls",
    "profile_duplicates",
    "profile_non_numeric",
    "explore_master",
    "validate_amfi_codes",
    "name_mismatches",
    "parse_nav_payloads",
    "fetch_run_summary",
]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), oracle_sql(name), sf001)


@pytest.mark.parametrize("name", CHECKED)
def test_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), oracle_sql(name), odd_dir)


def test_name_match_ignores_case_and_spacing(spark):
    from fundmart.plans.quality import name_mismatches

    fetches = spark.createDataFrame(
        [
            (1, " 100", "ok", (("Alpha  Growth\tFund",),)),
            (2, "100", "ok", (("alpha fund",),)),
            (3, "100", "ok", ((None,),)),
            (4, "100", "failed", None),
        ],
        "fetch_id long, scheme_code string, fetch_status string, payload struct<meta: struct<scheme_name: string>>",
    )
    funds = spark.createDataFrame([(100, "ALPHA Growth Fund ")], "amfi_code long, scheme_name string")
    got = {r.fetch_id: r.is_match for r in name_mismatches(fetches, funds).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_quality_report_agrees_with_the_profiles(spark, odd_dir):
    report = jobs.data_quality_report(spark, odd_dir).collect()
    sections = {r.section for r in report}
    assert {"load", "shape", "nulls", "duplicates", "non_numeric", "master", "codes", "names"} <= sections
    rows = {(r.section, r.dataset, r.metric): r.value for r in report if not r.metric.startswith("mismatch:")}
    for r in jobs.profile_shape(spark, odd_dir).collect():
        assert rows[("shape", r.dataset, "row_count")] == str(r.row_count)
    for r in jobs.profile_duplicates(spark, odd_dir).collect():
        assert rows[("duplicates", r.dataset, "duplicate_rows")] == str(r.duplicate_rows)
    codes = jobs.validate_amfi_codes(spark, odd_dir).first()
    assert rows[("codes", "nav_history", "extra_in_history")] == str(codes.extra_in_history)
    mism = [r for r in jobs.name_mismatches(spark, odd_dir).collect() if not r.is_match]
    assert rows[("names", "nav_fetches", "mismatched")] == str(len(mism))


def test_missing_dataset_is_reported_and_skipped(spark, tmp_path, odd_dir):
    # A copy of the odd-rows folder without its fund master.
    folder = tmp_path / "partial"
    folder.mkdir()
    for name in set(RAW_DATASETS) - {"fund_master"}:
        shutil.copyfile(f"{odd_dir}/{name}.parquet", folder / f"{name}.parquet")
    report = jobs.data_quality_report(spark, str(folder)).collect()
    status = {r.dataset: r.metric for r in report if r.section == "load"}
    assert status["fund_master"] == "missing"
    assert status["nav_history"] == "loaded"
    assert not any(r.section == "master" for r in report)


def test_profiles_fail_on_an_unreadable_dataset(spark, tmp_path):
    (tmp_path / "fund_master.parquet").write_text("not a Parquet file")
    for profile in (jobs.profile_shape, jobs.profile_nulls, jobs.profile_duplicates):
        with pytest.raises(Exception, match="parquet"):
            profile(spark, str(tmp_path)).collect()
