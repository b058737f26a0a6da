"""Jobs on the small tables with NULLs, repeated rows and repeated keys still match their SQL."""

import os

import pytest

from barmart import sql as refsql
from barmart.plans import jobs
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", refsql.names())
def test_odd_tables_match_their_sql(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    got = getattr(jobs, f"{name}_job")(spark, odd)
    cols, want = duck(odd, refsql.load(name))
    assert got.columns == cols
    assert_same(got.collect(), want)
