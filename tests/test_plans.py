"""Guards on physical plans: pushdown, pruning, no per-row Python, no pair joins."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from binwise import jobs
from binwise.plans import orders as od
from binwise.plans import tags as tg

RUN = dt.datetime(2027, 1, 4, 18, 0)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_reads_filter_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.put_away_reads(spark, sf001))
    assert "EqualTo(company,1)" in text and "StringStartsWith(lot,22)" in text


def test_projection_is_pruned(spark, sf001):
    text = plan_text(jobs.stock_by_bin(spark, sf001))
    assert "ReadSchema: struct<source:string,bin:string,sku:string>" in text


def _pure_plans(spark, base):
    def t(name):
        return jobs._t(spark, base, name)
    yield "tag_queue_refresh", tg.tag_queue_refresh(t("erp_tags"), t("erp_skus"), t("erp_phase_moves"),
                                                    t("erp_tag_reads"), t("erp_epc"), t("bin_tags"),
                                                    t("tag_queue"), RUN)
    yield "pick_queue_refresh", od.pick_queue_refresh(t("erp_suggestions"), t("erp_orders"), t("pick_queue"), RUN)
    for name in ("bin_allocation_by_quantity", "demand_positions", "customer_pick_waves", "inventory_vs_shelf",
                 "last_read_per_tag", "tag_epc_extract", "sku_supply_gap", "stale_line_quantities"):
        yield name, getattr(jobs, name)(spark, base)


@pytest.mark.parametrize("index", range(10))
def test_no_row_python_and_no_pair_joins(spark, sf001, index):
    name, df = list(_pure_plans(spark, sf001))[index]
    text = plan_text(df)
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} uses {bad}"


def test_allocation_has_one_shuffle_by_sku(spark, sf001):
    text = plan_text(jobs.bin_allocation(spark, sf001))
    assert "MapInPandas" in text and "hashpartitioning(sku" in text
    assert "BatchEvalPython" not in text


def test_last_read_aggregates_by_hash(spark, sf001):
    assert "SortAggregate" not in plan_text(jobs.last_read_per_tag(spark, sf001))
