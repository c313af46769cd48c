"""Each query with reference SQL returns exactly the rows that SQL returns,
on the regular tables and on the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from ledgerline.plans import checks, consolidation, deliveries, extracts, kpis, lod_views, reconciliation, reports
from ledgerline.plans.sql import reference_queries
from tests.conftest import assert_same_rows, table_folder

QUERIES = {
    **{n: getattr(reports, n) for n in dir(reports) if not n.startswith("_")},
    **{n: getattr(checks, n) for n in dir(checks) if not n.startswith("_")},
    **{n: getattr(consolidation, n) for n in dir(consolidation) if not n.startswith("_")},
    **{n: getattr(deliveries, n) for n in dir(deliveries) if not n.startswith("_")},
    **{n: getattr(extracts, n) for n in dir(extracts) if not n.startswith("_")},
    **{n: getattr(kpis, n) for n in dir(kpis) if not n.startswith("_")},
    **{n: getattr(lod_views, n) for n in dir(lod_views) if not n.startswith("_")},
    **{n: getattr(reconciliation, n) for n in dir(reconciliation) if not n.startswith("_")},
}

REFERENCE = reference_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, name, folder):
    path = table_folder(folder)
    df = QUERIES[name](spark, path)
    assert_same_rows(df, REFERENCE[name], path)
