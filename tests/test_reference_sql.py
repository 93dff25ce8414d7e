"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from bourse import jobs, reference_sql
from tests.compare import mismatches
from tests.conftest import data_dir

# The odd folder holds nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_matches_reference_sql(spark, name, folder):
    landing = os.path.join(data_dir(), folder)
    problems = mismatches(getattr(jobs, name)(spark, landing), landing, reference_sql.ALL[name])
    assert not problems, "\n".join(problems)
