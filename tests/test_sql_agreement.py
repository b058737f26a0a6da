"""Every job with expected-result SQL returns the same rows as that SQL, at sf0.01."""

import pytest

from barmart import sql as refsql
from barmart.plans import jobs

from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", refsql.names())
def test_job_matches_its_sql(spark, data_dir, name):
    sf = f"{data_dir}/sf0.01"
    job = getattr(jobs, f"{name}_job")
    got = job(spark, sf)
    cols, want = duck(sf, refsql.load(name))
    assert got.columns == cols
    assert_same(got.collect(), want)
