"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from parcelspark.queries.index import QUERIES
from parcelspark.settings import BOX_POINTS, HOT_KEY_PAIRS


@pytest.fixture
def plans_of(spark, odd_dir, monkeypatch, capsys):
    """Return a function that captures a query's final plan and the plan of each checkpoint."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plans(name: str, mode: str = "formatted") -> str:
        def explain_and_checkpoint(df):
            df.explain(mode)
            return original_checkpoint(df)

        monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
        QUERIES[name](spark, odd_dir).explain(mode)
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "area_name_suggestions",
        "house_office_amenities",
        "rank_address_candidates",
        "registry_changes",
        "similar_street_matches",
    ],
)
def test_query_uses_only_equi_joins_and_no_python_udfs(plans_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InArrow|InPandas", plans_of(name)
    )


def test_property_report_does_not_shuffle_buildings(plans_of):
    plan = plans_of("property_report")
    assert "SortMergeJoin" not in plan
    assert all(
        "id#" not in columns for columns in re.findall(r"\) Exchange\nInput.*", plan)
    )


@pytest.mark.parametrize("name", ["parse_forward_responses", "parse_reverse_responses"])
def test_each_response_is_parsed_once(plans_of, name):
    assert plans_of(name).count("from_json(") == 1
