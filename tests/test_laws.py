"""Laws the jobs promise, checked on the smallest input tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import data_dir
from ordermart.operators import marts as M
from ordermart.plans import bronze, cycle, gold, quality, silver
from ordermart.sources.tables import landing_files


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_full_refresh_cycle_equals_rebuild(spark):
    folder = data_dir("sf0.001")
    final = cycle.full_refresh_cycle(spark, folder)
    raw_after = bronze.bronze_resume_after_stop(spark, folder)
    rebuilt = M.sales_by_year(silver.clean_table(raw_after, landing_files(spark, folder)))
    assert rows(final) == rows(rebuilt)


def test_change_set_inserts_every_final_key_once(spark):
    folder = data_dir("sf0.01")
    changes = cycle.silver_change_set(spark, folder)
    inserted = changes.agg(F.sum("inserted")).first()[0]
    assert inserted == silver.clean_lines(spark, folder).count()
    assert changes.count() == spark.read.parquet(f"{folder}/order_lines_raw.parquet").select(
        "file_id").distinct().count()


def test_upsert_law_and_as_of_growth(spark):
    folder = data_dir("sf0.001")
    assert rows(silver.silver_upsert(spark, folder)) == rows(silver.clean_lines(spark, folder))
    early = silver.silver_as_of(spark, folder, "2020-06-30 23:59:59").select(
        "numero_pedido", "numero_linha_pedido")
    late = silver.silver_as_of(spark, folder, "2022-06-30 23:59:59").select(
        "numero_pedido", "numero_linha_pedido")
    assert early.subtract(late).count() == 0
    everything = silver.silver_as_of(spark, folder, "2999-01-01 00:00:00")
    assert rows(everything) == rows(silver.clean_lines(spark, folder))


def test_approximations_within_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {(r.ano, r.mes): r.top_pedidos for r in gold.top_months_by_orders(spark, folder).collect()}
    for r in gold.approx_distinct_orders_by_month(spark, folder).collect():
        e = exact[(r.ano, r.mes)]
        assert abs(r.approx_orders - e) <= 0.05 * e + 2
    clean = silver.clean_lines(spark, folder).filter(F.col("vendas_calculado").isNotNull())
    values = {}
    for r in clean.select("ano", "vendas_calculado").collect():
        values.setdefault(r.ano, []).append(r.vendas_calculado)
    for r in gold.approx_line_amount_quantiles(spark, folder).collect():
        vs = sorted(values[r.ano])
        n = len(vs)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_marts_agree_on_units(spark):
    folder = data_dir("sf0.001")
    recon = {r.source: r for r in gold.mart_totals_reconciliation(spark, folder).collect()}
    assert len({r.units for r in recon.values()}) == 1
    assert recon["clean"].line_count == recon["sales_by_year"].line_count
    stacked = gold.gold_refresh(spark, folder)
    per_mart = {r.mart: r.units for r in stacked.groupBy("mart").agg(
        F.sum("quantidade_total").alias("units")).collect()}
    assert len(set(per_mart.values())) == 1


def test_drift_gate_blocks_and_audits(spark):
    folder = data_dir("sf0.01")
    outcomes = {r.file_id: r.outcome for r in cycle.schema_drift_gate(spark, folder).collect()}
    conflicts = {r.file_id for r in bronze.csv_type_conflicts(spark, folder).collect()}
    assert conflicts and all(outcomes[f] in ("blocked", "not run") for f in conflicts)
    assert list(outcomes.values()).count("blocked") == 1


def test_replayed_files_compare_multisets(spark):
    import datetime as dt
    from rows import FILES_SCHEMA, HEADER, RAW_SCHEMA
    t = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([
        (1, "a.csv", t, HEADER, "sftp"), (2, "a.csv", t + dt.timedelta(days=1), HEADER, "sftp"),
        (3, "a.csv", t + dt.timedelta(days=2), HEADER, "sftp"), (4, "b.csv", t, HEADER, "api"),
        (5, "b.csv", t + dt.timedelta(days=1), HEADER, "api")], FILES_SCHEMA)
    line = (7, 1, 2.0, 1, 2.0, "1/1/2024 0:00", None, 1, 1, 2024, None)
    other = (8, 1, 2.0, 1, 2.0, "1/1/2024 0:00", None, 1, 1, 2024, None)
    raw = spark.createDataFrame([(*line, 1), (*line, 1), (*line, 2), (*line, 2),
                                 (*line, 3), (*other, 3), (*line, 4)], RAW_SCHEMA)
    got = {r.file_id: (r.original_file_id, r.same_rows)
           for r in quality.Q.replays(files, raw).collect()}
    assert got == {2: (1, True), 3: (1, False), 5: (4, None)}


def test_run_reports_are_queryable(spark):
    from ordermart.plans.report import RunReport
    from ordermart.session import new_workspace
    from ordermart.sources.store import TableStore
    store = TableStore(spark, new_workspace(spark, "test-report"))
    report = RunReport("bronze")
    with report.stage("read"):
        pass
    report.rows("count", spark.range(5))
    report.finish()
    report.save(store)
    saved = store.read("logs", "run_metrics").collect()
    assert sorted((r.layer, r.stage, r.rows or 0) for r in saved) == [
        ("bronze", "count", 5), ("bronze", "finished", 0), ("bronze", "read", 0)]
    assert len({r.run_id for r in saved}) == 1


def test_status_transitions_brute_force(spark):
    from rows import files_frame, landed, raw_frame
    # Made-up history: key (1, 1) goes Shipped -> On Hold -> On Hold -> Cancelled, key (2, 1) stays.
    base = (1, 1, 2.0, 1, 2.0, "1/5/2021 0:00")
    versions = [("Shipped", 1), ("On Hold", 2), ("on hold", 3), ("Cancelled", 4)]
    raw = None
    for status, fid in versions:
        part = raw_frame(spark, [(*base, status, 1, 1, 2021),
                                 (2, 1, 1.0, 1, 1.0, "1/5/2021 0:00", "Shipped", 1, 1, 2021)], fid)
        raw = part if raw is None else raw.unionByName(part)
    files = files_frame(spark, [(f, landed(f)) for f in (1, 2, 3, 4)])
    got = sorted(tuple(r) for r in cycle.status_transitions(raw, files).collect())
    assert got == [("EM ESPERA", "CANCELADO", 1, 1), ("ENVIADO", "EM ESPERA", 1, 1)]


def test_raw_loads_add_exactly_the_clean_files(spark):
    folder = data_dir("sf0.01")
    raw = spark.read.parquet(f"{folder}/order_lines_raw.parquet")
    parsed = bronze.csv_ingest(spark, folder)
    bad = parsed.filter(F.size("bad_columns") > 0).select("file_id").distinct()
    good = parsed.join(bad, "file_id", "left_anti").drop("line_no", "bad_columns")
    good = good.select(*raw.columns)
    assert rows(bronze.bronze_load(spark, folder)) == rows(raw.unionByName(good))
    fresh = good.join(raw.select("file_id").distinct(), "file_id", "left_anti")
    assert rows(bronze.bronze_resume_after_stop(spark, folder)) == rows(raw.unionByName(fresh))


def test_history_holds_the_clean_table_of_every_moment(spark, small_dir):
    history = cycle.silver_history(spark, small_dir).cache()
    now, then = silver.clean_lines(spark, small_dir), silver.silver_as_of(spark, small_dir)
    moment = F.to_timestamp_ntz(F.lit(silver.AS_OF_DEFAULT))
    held = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    for clean, versions in ((now, history.filter("valid_to is null")), (then, history.filter(held))):
        same = versions.select(*clean.columns)
        assert same.exceptAll(clean).isEmpty() and clean.exceptAll(same).isEmpty() and not clean.isEmpty()
    assert history.filter("version > 1").count() > 0
