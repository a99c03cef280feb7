"""Every job with reference SQL returns the same rows as that SQL, on scale 0.01 and on the dirty copy."""

import os

import pytest

from compare import duck, rows_of, same_rows
from logweave.oracles import ORACLE_SQL
from logweave.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = rows_of(getattr(jobs, name)(spark, path))
    want = duck(path, ORACLE_SQL[name])
    assert len(got) == len(want)
    assert same_rows(got, want)
