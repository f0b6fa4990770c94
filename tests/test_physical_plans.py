"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from hearthline.plans import audits, operations, search
from tests.support import data_folder


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query) -> str:
        query(spark, data_folder("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_search_pushes_down_filters_and_parses_each_document_once(plan_of):
    plan = plan_of(search.search_listings_page)
    assert re.search(r"PushedFilters: .*EqualTo\(listingstatus,ACT\)", plan)
    assert plan.count("from_json(") == plan.count("ReadSchema") == 2
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        audits.duplicate_keys,
        audits.duplicate_rows,
        audits.status_coverage,
        audits.suspected_rentals,
    ],
)
def test_column_audits_prune_json_data_column(plan_of, query):
    assert "data:string" not in plan_of(query)


@pytest.mark.parametrize("query", [operations.recent_runs, search.find_by_address])
def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


def test_lookups_do_not_broadcast_when_auto_broadcast_is_disabled(
    plan_of, large_table_plans
):
    assert "Broadcast" not in plan_of(search.lookup_listings) + plan_of(
        audits.agent_shortfall
    )
