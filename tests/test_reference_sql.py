"""Each query with reference SQL returns exactly the rows DuckDB returns for it."""

import pytest

from arrears.operators.reference_sql import ORACLE_SQL
from arrears.plans import jobs
from tests.helpers import duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(duck(root), ORACLE_SQL[name])
    assert len(got) == len(want)
    assert got == want
