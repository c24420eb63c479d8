"""Table maintenance: overwrite protection, versioned rewrites, inserts, merges, appends."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cohortkit.jobs import tables
from cohortkit.operators.cohort import select_cohort
from cohortkit.plans import tables as pt
from cohortkit.plans.progression import progression_table
from cohortkit.sources import claims as src
from cohortkit.sources import tables as tb
from cohortkit.sources.schemas import PROGRESSION, VENDOR_MEDICAL
from tests.oracle import rows_of


@pytest.fixture()
def where(scratch):
    return os.path.join(scratch, "tables", uuid.uuid4().hex)


def _name(prefix="t"):
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def test_save_table_refuses_non_empty_location(spark, where):
    df = spark.range(3)
    tb.save_table(df, where)
    with pytest.raises(FileExistsError):
        tb.save_table(spark.range(5), where)
    assert tb.save_table(spark.range(5), where, overwrite=True).count() == 5


def test_build_cohort_table_reads_back_and_replaces(spark, data_root, where):
    claims = src.medical_claims(spark, os.path.join(data_root, "odd"))
    saved = pt.build_cohort_table(claims, where)
    assert rows_of(saved.collect()) == rows_of(select_cohort(claims).collect())
    n = saved.count()
    with pytest.raises(FileExistsError):
        pt.build_cohort_table(claims, where)
    again = pt.build_cohort_table(claims, where, overwrite=True)
    assert again.count() == n


def test_register_external_table_twice_gives_one_registration(spark, data_root):
    tb.create_namespace(spark, "cohort_test")
    tb.create_namespace(spark, "cohort_test")
    path = src.table_path(os.path.join(data_root, "sf0.001"), "medical_claims")
    first = tb.register_external_table(spark, "cohort_test.mx", path, declared=VENDOR_MEDICAL).count()
    second = tb.register_external_table(spark, "cohort_test.mx", path, declared=VENDOR_MEDICAL)
    assert second.count() == first == spark.read.parquet(path).count()
    assert len(second.columns) == 29
    assert [t.name for t in spark.catalog.listTables("cohort_test")].count("mx") == 1


def test_insert_by_position_twice_doubles_rows(spark, where):
    table = _name("progress")
    tb.declare_table(spark, table, where, PROGRESSION)
    rows = spark.createDataFrame(
        [("P1", "2021-01-15", "2021-08-15", 7)], "p string, a string, b string, gap int"
    ).select("p", F.col("a").cast("date"), F.col("b").cast("date"), "gap")
    tb.insert_by_position(rows, table)
    tb.insert_by_position(rows, table)
    got = spark.table(table).collect()
    assert len(got) == 2 and str(got[0].month_difference) == "7.00"
    tb.insert_by_position(rows, table, overwrite=True)
    assert spark.table(table).count() == 1


def test_failed_rewrite_leaves_previous_version(spark, where):
    table = _name("scratch")
    tb.save_table(spark.range(4).withColumn("flag", F.lit(None).cast("int")), where, table)
    bad = spark.table(table).withColumn("flag", F.raise_error(F.lit("boom")).cast("int"))
    with pytest.raises(Exception):
        tb.rewrite_table(spark, table, bad)
    assert spark.table(table).count() == 4
    good = tb.update_column(spark, table, "flag", F.lit(1))
    assert {r.flag for r in good.collect()} == {1}


def test_add_then_update_column(spark, where):
    table = _name("records")
    tb.save_table(spark.range(3).withColumn("d", F.lit("2020-05-01").cast("date")), where, table)
    added = tb.add_column(spark, table, "first_diagnosis_flag", "INT")
    assert {r.first_diagnosis_flag for r in added.collect()} == {None}
    updated = tb.update_column(spark, table, "first_diagnosis_flag", F.when(F.year("d") == 2020, 1).otherwise(0))
    assert {r.first_diagnosis_flag for r in updated.collect()} == {1}


def test_refresh_flag_is_idempotent(spark, data_root, where):
    cohort = select_cohort(src.medical_claims(spark, os.path.join(data_root, "odd")))
    table = _name("cohort_delta")
    first = rows_of(pt.refresh_first_diagnosis_flag(spark, cohort, where, table).collect())
    second = rows_of(pt.refresh_flag(spark, table).collect())
    assert first == second


def test_merge_by_key_updates_inserts_and_is_idempotent(spark, where):
    table = _name("merge")
    tb.save_table(spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int"), where, table)
    updates = spark.createDataFrame([("B", 20), ("C", 30)], "k string, v int")
    once = sorted(tuple(r) for r in tb.merge_by_key(spark, table, updates, ["k"]).collect())
    twice = sorted(tuple(r) for r in tb.merge_by_key(spark, table, updates, ["k"]).collect())
    assert once == twice == [("A", 1), ("B", 20), ("C", 30)]


def test_upsert_equals_full_build(spark, data_root, where):
    claims = src.medical_claims(spark, os.path.join(data_root, "odd"))
    table = _name("progression")
    merged = pt.upsert_progression_table(spark, claims, where, table)
    assert rows_of(merged.collect()) == rows_of(progression_table(select_cohort(claims)).collect())
    again = pt.upsert_progression_table(spark, claims, where, table)
    assert rows_of(again.collect()) == rows_of(merged.collect())


def test_incremental_append_resumes_without_loss_or_repeat(spark, data_root, where):
    claims = src.medical_claims(spark, os.path.join(data_root, "odd"))
    partial = pt.incremental_cohort_append(spark, claims, where, max_months=5)
    assert len(tb.MonthlyAppender(spark, where).committed()) == 5
    assert partial.count() <= select_cohort(claims).count()
    # A crash after writing a month's rows but before its commit is retried cleanly.
    appender = tb.MonthlyAppender(spark, where)
    months = sorted(r[0] for r in claims.select("vendorfilemonth").distinct().collect())
    pending = [m for m in months if m not in appender.committed()][:1]
    rows = select_cohort(claims).where(F.col("vendorfilemonth").isin(pending)).withColumn("_delivery", F.col("vendorfilemonth"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_delivery").parquet(f"{where}/data")
    final = pt.incremental_cohort_append(spark, claims, where)
    assert rows_of(final.collect()) == rows_of(select_cohort(claims).collect())
    assert tb.MonthlyAppender(spark, where).committed() == months


def test_scratch_sample_is_a_sub_multiset(spark, data_root, where):
    from cohortkit.operators.cohort import first_date_lines

    records = first_date_lines(select_cohort(src.medical_claims(spark, os.path.join(data_root, "odd"))))
    sample = pt.scratch_sample_table(records, where, _name("scratch_sample"))
    got, pool = rows_of(sample.collect()), rows_of(records.collect())
    assert sum(got.values()) == min(5, sum(pool.values()))
    assert not (got - pool)


def test_quarantine_splits_input(spark, data_root, where):
    claims = src.medical_claims(spark, os.path.join(data_root, "odd"))
    clean, quarantined = pt.quarantine_unusable_claims(claims, f"{where}/clean", f"{where}/q")
    assert clean.count() + quarantined.count() == claims.count()
    assert rows_of(clean.collect()) + rows_of(quarantined.drop("reject_reason").collect()) == rows_of(claims.collect())


def test_registration_keeps_columns_of_later_files(spark, where):
    spark.range(2).write.parquet(f"{where}/deliveries/a")
    spark.range(2, 4).selectExpr("id", "'x' AS added").write.parquet(f"{where}/deliveries/b")
    spark.read.parquet(f"{where}/deliveries/a").write.mode("append").parquet(f"{where}/all")
    spark.read.parquet(f"{where}/deliveries/b").write.mode("append").parquet(f"{where}/all")
    tb.create_namespace(spark, "cohort_work")
    got = tb.register_external_table(spark, f"cohort_work.{_name()}", f"{where}/all")
    assert sorted(map(tuple, got.select("id", "added").collect()), key=lambda r: r[0]) == [(0, None), (1, None), (2, "x"), (3, "x")]


def test_progression_table_recovers_from_a_stop_before_registration(spark, data_root, where):
    cohort = select_cohort(src.medical_claims(spark, os.path.join(data_root, "odd")))
    spark.createDataFrame([], PROGRESSION).write.parquet(tb.version_path(where, 1))  # written, never registered
    table = _name("progression")
    first = pt.build_progression_table(spark, cohort, where, table).count()
    assert first and pt.build_progression_table(spark, cohort, where, table).count() == first


def test_named_jobs_refuse_replace_and_recover(spark, data_root, where):
    from cohortkit.jobs import tables as jobs

    data, table = os.path.join(data_root, "odd"), f"cohort_work.{_name()}"
    spark.range(3).write.parquet(tb.version_path(where, 1))  # written by a run that stopped before registering it
    first = rows_of(jobs.build_cohort_table(spark, data, where, table).collect())
    with pytest.raises(FileExistsError):
        jobs.build_cohort_table(spark, data, where, table)
    jobs.build_cohort_table(spark, data, where, table, overwrite=True)
    assert rows_of(spark.table(table).collect()) == first

    table = f"cohort_work.{_name()}"
    rows = rows_of(jobs.insert_progression_rows(spark, data, f"{where}/p", table).collect())
    assert set(rows.values()) == {2}
    assert rows_of(jobs.insert_progression_rows(spark, data, f"{where}/p", table).collect()) == rows


def test_stopped_append_keeps_the_months_before(spark, where):
    months = [f"2020{m:02d}" for m in range(1, 6)]
    rows = spark.createDataFrame([(m, k) for m in months for k in range(3)], "month string, k int")
    failing = rows.withColumn("k", F.when(F.col("month") == "202004", F.raise_error(F.lit("stopped")).cast("int")).otherwise(F.col("k")))
    appender = tb.MonthlyAppender(spark, where)
    with pytest.raises(Exception, match="stopped"):
        appender.append(failing, "month", months, at_once=2)
    assert appender.committed() == months[:2]
    assert appender.append(rows, "month", months, at_once=2) == months[2:]
    assert rows_of(appender.read(rows.schema).collect()) == rows_of(rows.collect())


def test_curated_files_follow_size_not_tasks(spark, where):
    rows = spark.range(0, 4000, 1, 20).selectExpr("concat('20200', 1 + id % 5) AS vendorfilemonth", "string(id) AS patient_id", "date'2020-01-01' AS service_from_date")
    saved = pt.curate_claims(rows, where)
    assert rows_of(saved.collect()) == rows_of(rows.collect())
    assert len(saved.inputFiles()) == 5


def counts(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("complete", [True, False])
def test_stopped_database_job_goes_on(spark, data_root, where, monkeypatch, complete):
    """The job is stopped once in each table, when its files are written completely or in part."""
    odd, name = os.path.join(data_root, "odd"), _name("db")
    claims, rx = src.medical_claims(spark, odd), src.pharmacy_claims(spark, odd)
    save, stopped = tb.save_table, set()

    def stopping(df, root, table=None, overwrite=False, partition_by=()):
        if root in stopped:
            return save(df, root, table, overwrite, partition_by)
        stopped.add(root)
        if complete:
            save(df, root)
        else:
            df.limit(3).write.parquet(f"{root}/v00001/part")
        raise KeyboardInterrupt

    monkeypatch.setattr(tb, "save_table", stopping)
    for _ in range(5):
        with pytest.raises(KeyboardInterrupt):
            pt.prepare_analysis_database(claims, rx, name, where)
    found = pt.prepare_analysis_database(claims, rx, name, where)
    monkeypatch.undo()
    tables = ["cohort_lines", "first_diagnosis_records", "flagged_cohort", "flagged_pharmacy", "progression"]
    assert sorted(r["table_name"] for r in found.collect()) == tables
    assert counts(found) == counts(pt.prepare_analysis_database(claims, rx, _name("db"), where + "-whole"))
    location = tb.table_location(spark, f"{name}.progression")
    assert counts(pt.prepare_analysis_database(claims.limit(0), rx, name, where)) == counts(found)  # finished tables stay
    assert tb.table_location(spark, f"{name}.progression") == location
    assert counts(pt.prepare_analysis_database(claims.limit(0), rx, name, where, overwrite=True)) == [(t, 0, 0) for t in tables]


def test_stopped_flag_job_goes_on(spark, data_root, where, monkeypatch):
    odd, table = os.path.join(data_root, "odd"), _name()
    monkeypatch.setattr(pt, "flag_service_year", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        tables.flag_service_year(spark, odd, where, table)
    monkeypatch.undo()
    want = rows_of(tables.flag_service_year(spark, odd).collect())
    for _ in range(2):
        assert rows_of(tables.flag_service_year(spark, odd, where, table).collect()) == want


@pytest.mark.parametrize("order", [("old", "new", "newest"), ("newest", "new", "old")])
def test_deliveries_widen_their_table(spark, where, order):
    files = {"old": "1 as a", "new": "2 as a, 'x' as b", "newest": "3 as a, cast(1.5 as decimal(9,2)) as c, array('y') as d"}
    table = _name()
    for name in order:
        spark.sql(f"select {files[name]}").write.parquet(f"{where}/{name}")
        for _ in range(2):  # again: adds nothing
            found = tb.register_deliveries(spark, table, where)
    assert sorted(tuple(r) for r in found.selectExpr("a", "b", "cast(c as string)", "d", "delivery").collect()) == [
        (1, None, None, None, "old"), (2, "x", None, None, "new"), (3, None, "1.50", ["y"], "newest")]
    spark.sql("select 'text' as a").write.parquet(f"{where}/odd")
    with pytest.raises(ValueError, match="another type"):
        tb.register_deliveries(spark, table, where)
