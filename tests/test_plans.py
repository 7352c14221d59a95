"""Physical-plan properties that matter at scale: no needless shuffles, pushed filters,
narrow scans, map-side top-n, bounded broadcasts and no Python in the hot path."""

from __future__ import annotations

import os

import pytest

from tradeloom.plans import contract_reports, generation, layouts, product_reports, table_jobs


@pytest.fixture(scope="module")
def sf():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module", autouse=True)
def full_metadata(spark):
    """Print scan metadata (pushed filters, read schema) in full."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def above(plan: str, operator: str) -> list[str]:
    """The lines of a plan that lead from its one ``operator`` to the top."""
    lines = [(len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-")) for line in plan.splitlines() if line.strip()]
    (at,) = [i for i, (_, text) in enumerate(lines) if text.startswith(f"{operator} ")]
    depth, found = lines[at][0], []
    for d, text in reversed(lines[:at]):
        if d < depth:
            depth = d
            found.append(text)
    return found


def test_generation_is_one_stage_without_shuffle(spark, sf):
    plan = executed(generation.generate_contracts(spark, sf))
    path = above(plan, "Range")
    # Only the small tables of allowed values are exchanged, never the generated rows.
    assert sum("BroadcastHashJoin" in step for step in path) == 7
    assert not any("Exchange" in step or "SortMergeJoin" in step for step in path)
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_scan_pushes_filters_and_prunes_columns(spark, sf):
    plan = executed(contract_reports.scan_contracts(spark, sf))
    assert "EqualTo(notional_currency,EUR)" in plan
    assert "GreaterThanOrEqual(execution_date" in plan
    assert "ReadSchema: struct<id:string,counterparty_id_1:string,notional_currency:string,notional_amount:float,execution_date:date>" in plan
    assert "Exchange" not in plan


def test_report_scans_read_only_needed_columns(spark, sf):
    plan = executed(contract_reports.counterparty_exposure(spark, sf))
    assert "trade_id" not in plan and "reporting_timestamp" not in plan


def test_top_n_is_limited_map_side(spark, sf):
    for df in (contract_reports.top_contracts_per_counterparty(spark, sf),
               product_reports.top_products_per_category(spark, sf),
               product_reports.top_parts_by_revenue_per_type(spark, sf)):
        assert executed(df).count("WindowGroupLimit") >= 2


def test_dimension_tables_are_broadcast(spark, sf):
    plan = executed(contract_reports.counterparty_enrichment(spark, sf))
    assert plan.count("BroadcastHashJoin") == 2


def test_line_items_are_aggregated_before_the_join(spark, sf):
    plan = executed(product_reports.top_parts_by_revenue_per_type(spark, sf))
    join_at = min(i for i in (plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin")) if i >= 0)
    assert "partial_sum" in plan[join_at:]


def test_hash_layout_has_exact_partition_count(spark, sf):
    plan = executed(layouts.hash_partition_contracts(spark, sf))
    assert "hashpartitioning(counterparty_id_1#" in plan and ", 200)" in plan


@pytest.mark.parametrize("job", [
    contract_reports.counterparty_running_notional, contract_reports.counterparty_reporting_gaps,
    contract_reports.contract_percentile_in_currency, product_reports.rank_products_in_category,
    product_reports.product_revenue_within_band, product_reports.customer_order_rolling_totals,
])
def test_ordered_measures_never_window_a_whole_group(spark, sf, job, monkeypatch):
    """The rows of a scan are windowed within range chunks before the scan is checkpointed."""
    plans, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint

    def recorded(self, *args, **kwargs):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", recorded)
    final = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert plans and all("rangepartitioning" in p and "_chunk" in p[p.index("Window") :] for p in plans)
    assert all("Python" not in p for p in [*plans, final])


def test_bucketed_dedupe_output_needs_no_shuffle_by_id(spark, sf):
    from tradeloom.operators.quality import distinct_by_id
    from tradeloom.plans import table_jobs

    deduped = table_jobs.dedupe_contracts(spark, sf, buckets=8)
    again = distinct_by_id(deduped, ["counterparty_id_1", "notional_amount"])
    plan = executed(again)
    assert "Exchange" not in plan
    assert again.count() == deduped.count()


def test_bucketed_table_has_one_file_per_bucket(spark, sf):
    from tradeloom.plans import table_jobs

    deduped = table_jobs.dedupe_contracts(spark, sf, buckets=8)
    assert len(deduped.inputFiles()) == 8


def test_reports_over_a_bucketed_distinct_table_shuffle_only_for_their_grouping(spark, sf):
    """The production pattern: one shuffle by id into a bucketed table, then reports without one."""
    from tradeloom.operators.quality import distinct_by_id
    from tradeloom.session import scratch_database
    from tradeloom.sources.tables import append_table, qualified, write_bucketed

    db, _ = scratch_database(spark, "t_pattern")
    append_table(spark.read.parquet(f"{sf}/contracts.parquet"), db, "contracts")
    raw = spark.table(qualified(db, "contracts")).repartition(8, "id")
    write_bucketed(distinct_by_id(raw), db, "contracts_distinct", "id", 8)
    distinct = spark.table(qualified(db, "contracts_distinct"))
    exposure = contract_reports.exposure_by_party(distinct)
    assert executed(exposure).count("Exchange") == 1
    from helpers import normalized

    expected = contract_reports.counterparty_exposure(spark, sf)
    assert normalized(exposure.collect()) == normalized(expected.collect())


def test_contracts_without_a_currency_have_a_percentile(spark):
    rows = [("a", None, 5.0), ("b", None, 7.0), ("c", "EUR", 1.0), ("d", "EUR", None)]  # made up for the test
    contracts = spark.createDataFrame(rows, "id string, notional_currency string, notional_amount float")
    got = {r.id: (r.percent_rank, r.cume_dist) for r in contract_reports.percentile_in_currency(contracts).collect()}
    assert got == {"a": (0.0, 0.5), "b": (1.0, 1.0), "c": (0.0, 1.0)}


def test_whole_contracts_are_dealt_out_before_they_are_compared(spark, sf):
    """Nearly all contracts differ, so a task that reads files must not hold its rows to look for copies."""
    path = above(executed(table_jobs.standardize_contract_codes(spark, sf)), "FileScan")
    steps = [step.split("(")[0] for step in path if step.startswith(("Exchange", "HashAggregate"))]
    assert steps[0].startswith("Exchange") and steps.count("HashAggregate") == len(steps) - 1
