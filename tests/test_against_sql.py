"""Every job with expected-result SQL returns the same rows as DuckDB, on the regular and the odd tables."""

import pytest

from compare import assert_same
from rostersnap.plans import catalog, history, oracles, publish, reports, steps, trends

MODULES = (catalog, steps, publish, reports, history, trends)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", oracles.oracle_names())
def test_job_matches_expected_sql(spark, tables, name):
    assert_same(_job(name)(spark, tables), tables, oracles.oracle_sql(name))
