"""Every job with a plain-SQL statement of its result returns exactly what DuckDB returns for it, on two table sets."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from tidemark.plans import account_loads, account_versions, accounts, devices, ledgers, members, payments, persons, streams

CASES = {
    name[: -len("_SQL")].lower(): (getattr(mod, name[: -len("_SQL")].lower()), getattr(mod, name))
    for mod in (account_loads, account_versions, accounts, devices, ledgers, members, payments, persons, streams)
    for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[: -len("_SQL")].lower())
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_result_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), duck(root, sql))
