"""Reports, staging and delivery merges: what lands on disk and what reruns change."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.oracle import normalise
from tillroll import jobs
from tillroll.operators import deliveries
from tillroll.plans import etl
from tillroll.sources.landed import read_invoice_lines


def test_write_report_job_matches_typed_lines_as_text(spark, small_tables_dir):
    written = jobs.write_report(spark, small_tables_dir)
    typed = jobs.conform_lines(spark, small_tables_dir)
    expected = typed.selectExpr(
        *[
            f"date_format({c}, 'yyyy-MM-dd HH:mm:ss') AS {c}" if c in ("invoice_ts", "received_at") else f"CAST({c} AS STRING) AS {c}"
            for c in typed.columns
        ]
    )
    assert normalise(written.collect(), False) == normalise(expected.collect(), False)


def test_merge_deliveries_any_order_or_grouping_gives_latest_delivery(spark, small_tables_dir, tmp_path):
    raw = read_invoice_lines(spark, small_tables_dir)
    expected = normalise(deliveries.latest_deliveries(raw).collect(), False)
    one = deliveries.merge_deliveries(spark, raw, str(tmp_path / "one"))
    assert normalise(one.collect(), False) == expected
    again = deliveries.merge_deliveries(spark, raw, str(tmp_path / "one"))
    assert normalise(again.collect(), False) == expected
    cut = raw.agg({"received_at": "max"}).first()[0]
    late, early = raw.where(raw.received_at >= cut), raw.where(raw.received_at < cut)
    target = str(tmp_path / "two")
    deliveries.merge_deliveries(spark, late, target)
    merged = deliveries.merge_deliveries(spark, early, target)
    assert normalise(merged.collect(), False) == expected


def _stored(folder: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("part-*")}


def test_repeated_merge_replaces_no_file_and_the_table_holds_just_the_result(spark, small_tables_dir, scratch):
    raw = read_invoice_lines(spark, small_tables_dir)
    target = f"{scratch}/table"
    merged = deliveries.merge_deliveries(spark, raw, target).count()
    before = _stored(target)
    deliveries.merge_deliveries(spark, raw, target)
    assert _stored(target) == before
    assert spark.read.parquet(target).count() == merged


def test_merging_nothing_into_a_new_table_gives_an_empty_table(spark, small_tables_dir, scratch):
    nothing = read_invoice_lines(spark, small_tables_dir).where("false")
    assert deliveries.merge_deliveries(spark, nothing, f"{scratch}/table").count() == 0
    assert deliveries.merge_deliveries(spark, nothing, f"{scratch}/table").count() == 0


def test_merge_that_failed_while_replacing_is_finished_by_the_next(spark, small_tables_dir, scratch, monkeypatch):
    raw = read_invoice_lines(spark, small_tables_dir)
    cut = raw.agg({"received_at": "max"}).first()[0]
    target = f"{scratch}/table"
    deliveries.merge_deliveries(spark, raw.where(raw.received_at < cut), target)

    def stop(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched:
        patched.setattr(deliveries, "_take_over", stop)
        with pytest.raises(OSError):
            deliveries.merge_deliveries(spark, raw, target)
    merged = deliveries.merge_deliveries(spark, raw.where("false"), target)
    assert normalise(merged.collect(), False) == normalise(deliveries.latest_deliveries(raw).collect(), False)


def test_half_removed_log_of_a_finished_merge_loses_nothing(spark, small_tables_dir, scratch, monkeypatch):
    raw = read_invoice_lines(spark, small_tables_dir)
    target = f"{scratch}/table"

    def stop_halfway(_, path):
        # A made-up stop: part of the data is gone, the commit marker is still there.
        for part in sorted(Path(path.removeprefix("file:")).glob("part-*"))[::2]:
            part.rename(part.with_name(f"_{part.name}"))
        raise OSError("made-up failure")

    with monkeypatch.context() as patched:
        patched.setattr(deliveries.fs, "remove_own", stop_halfway)
        with pytest.raises(OSError):
            deliveries.merge_deliveries(spark, raw.repartition(4), target)
    merged = deliveries.merge_deliveries(spark, raw.where("false"), target)
    assert normalise(merged.collect(), False) == normalise(deliveries.latest_deliveries(raw).collect(), False)


def test_new_files_rewrite_no_old_one_and_a_redelivery_only_its_day(spark, small_tables_dir, scratch):
    latest = deliveries.latest_deliveries(read_invoice_lines(spark, small_tables_dir))
    is_new = "pmod(xxhash64(source_file), 3) = 0"
    target = f"{scratch}/table"
    deliveries.merge_deliveries(spark, latest.where(f"NOT {is_new}"), target)
    before = _stored(target)
    deliveries.merge_deliveries(spark, latest.where(is_new), target)
    after = _stored(target)
    assert before.items() < after.items()

    again = latest.where(latest.source_file == latest.agg({"source_file": "min"}).first()[0])
    later = again.selectExpr(*(c for c in again.columns if c != "received_at"), "received_at + INTERVAL 3 DAYS AS received_at").limit(1)
    merged = deliveries.merge_deliveries(spark, later, target)
    assert merged.count() == latest.count() - again.count() + 1
    assert len({Path(p).parent for p in after.keys() ^ _stored(target).keys()}) == 1


def test_file_delivery_audit_counts(spark, tables_dir):
    audit = jobs.file_delivery_audit(spark, tables_dir)
    raw = read_invoice_lines(spark, tables_dir)
    assert audit.count() == raw.select("source_file").distinct().count()
    assert audit.agg({"total_rows": "sum"}).first()[0] == raw.count()
    redelivered = audit.where("deliveries > 1")
    assert redelivered.count() > 0
    assert redelivered.where("first_received_at >= last_received_at").count() == 0


def test_write_all_reports_counts_rows(spark, small_tables_dir):
    result = {r["report"]: r["rows"] for r in jobs.write_all_reports(spark, small_tables_dir).collect()}
    assert len(result) == 13
    assert result["p1_total_facturas"] == 1
    assert result["extra_join_facturas_clientes"] == jobs.invoices_with_customer_profile(spark, small_tables_dir).count()


def test_retail_etl_run_resumes_without_redoing_committed_stages(spark, tables_dir, tmp_path):
    from tillroll.plans import etl
    from tillroll.sources import archives
    from tillroll.sources.landed import read_retail_archives

    table = read_retail_archives(spark, tables_dir)
    work = str(tmp_path / "run")
    first = sorted(tuple(r) for r in etl.retail_etl_run(spark, table, work).collect())
    staged = spark.read.parquet(f"{work}/staged")
    expected_rows = archives.workbook_rows(archives.expand_archives(spark, table)).count()
    assert archives.workbook_rows(staged).count() == expected_rows
    assert archives.archive_rejects(staged).count() >= 1
    audit = spark.read.parquet(f"{work}/audit").first()
    assert audit["raw_rows"] == expected_rows
    assert audit["raw_rows"] == audit["kept_rows"] + audit["dropped_rows"]
    staged_files = sorted(os.listdir(f"{work}/staged"))
    # A stop after some reports: one report lost its commit marker.
    os.remove(f"{work}/reports/p4_producto_mas_vendido/_SUCCESS")
    second = sorted(tuple(r) for r in etl.retail_etl_run(spark, table, work).collect())
    assert second == first
    assert sorted(os.listdir(f"{work}/staged")) == staged_files
    assert [r for r in first if r[0] == "p1_total_facturas"] == [("p1_total_facturas", 1)]


def test_reports_from_the_rollup_equal_reports_from_lines(spark, tables_dir):
    from tillroll.operators.conform import sales_from_raw
    from tillroll.operators.rollups import sales_rollup
    from tillroll.plans import etl

    raw = read_invoice_lines(spark, tables_dir)
    sales = sales_from_raw(raw)
    from_lines = etl.business_reports(raw, sales)
    from_rollup = etl.business_reports(raw, sales, sales_rollup(sales))
    for (name, a), (_, b) in zip(from_lines, from_rollup):
        assert a.columns == b.columns, name
        assert a.collect() == b.collect(), name


def test_finished_run_writes_nothing_and_a_missing_report_only_itself(spark, small_tables_dir, scratch):
    raw = read_invoice_lines(spark, small_tables_dir)
    etl.write_all_reports(spark, raw, scratch)
    before = {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("part-*")}
    gone = Path(scratch) / etl.REPORT_FOLDERS[3] / "_SUCCESS"
    gone.rename(gone.with_name("unfinished"))
    etl.write_all_reports(spark, raw, scratch, skip_committed=True)
    after = {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("part-*")}
    assert {p.parent.name for p in before.keys() ^ after.keys()} == {etl.REPORT_FOLDERS[3]}
    broken = spark.createDataFrame([], "unusable string")
    assert etl.write_all_reports(spark, broken, scratch, skip_committed=True).count() == 13
