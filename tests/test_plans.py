"""Compare every plan with its brute-force reference model on edge-case data."""

from unittest.mock import patch

import pytest

from logsilt.plans.index import PLANS
from logsilt.session import in_parallel
from logsilt.sinks.archive import Archive
from tests.compare import assert_same_rows
from tests.logs import committed_paths, read_visible_files
from tests.models import get_reference_model
from tests.models.terms import Tables
from tests.plan_runs import running


@pytest.fixture(scope="module")
def opened():
    """Spy on the Archive constructor to record every archive the plans open."""
    with patch.object(
        Archive, "__init__", autospec=True, side_effect=Archive.__init__
    ) as init_spy:
        yield init_spy


@pytest.fixture(scope="module")
def results(request, strained, odd_dir, opened):
    with running(request, PLANS, strained, odd_dir) as futures:
        yield futures


@pytest.fixture(scope="module")
def tables(odd_dir):
    return Tables(odd_dir)


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_model(results, tables, name):
    expected = list(get_reference_model(name)(tables))
    assert expected, "the tables give this plan nothing to find"
    assert_same_rows(results[name].result(), expected)


def test_archives_opened_by_plans_contain_exactly_their_committed_files(spark, opened):
    archives = [call.args[0] for call in opened.call_args_list]
    for archive, committed in zip(
        archives, in_parallel(spark, committed_paths, archives)
    ):
        assert set(read_visible_files(archive)) == {
            path for path in committed if "://" not in path and path[0] != "_"
        }
