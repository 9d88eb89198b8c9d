"""Every query that has reference SQL agrees with it on the clean sf0.01
tables and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from featurekiln import jobs
from tests.oracle import compare, reference_names


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sf001(spark, sf001, name):
    problems = compare(getattr(jobs, name)(spark, sf001), sf001, name)
    assert not problems, problems


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_odd(spark, odd, name):
    problems = compare(getattr(jobs, name)(spark, odd), odd, name)
    assert not problems, problems
