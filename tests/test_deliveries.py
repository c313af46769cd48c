"""Loading and consolidating CSV exports, quarantine, and publishing all reports together."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerline.plans import consolidation, deliveries, publishing
from ledgerline.plans.inputs import merged_sales
from ledgerline.schemas import CUSTOMERS, SOURCE_SCHEMAS
from ledgerline.sources.csv import export_tables, import_tables
from ledgerline.sources.tables import read_table
from tests.conftest import normalized, table_folder


def without_empty_text(df):
    return df.select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def small_tables(spark, customers=(1, 2), sales=((10, 1, 5), (11, 2, 5), (12, None, 5))):
    """Made-up rows of all six tables; the secondary system is empty."""
    day = dt.datetime(2025, 1, 2, 3, 4, 5, 60)
    tables = {
        "customers_a": [(c, f"name {c}", *(None,) * 7, dt.date(2020, 1, 1)) for c in customers],
        "products_a": [(5, "thing", " toys", 10, 4, None, 1)],
        "purchases_a": [(*s, day, 2, 10, 20, "Cash", "Completed", day) for s in sales],
        "customers_b": [],
        "products_b": [],
        "purchases_b": [],
    }
    return {name: _typed(spark, rows, SOURCE_SCHEMAS[name]) for name, rows in tables.items()}


def _typed(spark, rows, schema):
    plain = ", ".join(f"{f.name} {'double' if 'decimal' in f.dataType.simpleString() else f.dataType.simpleString()}" for f in schema)
    rows = [tuple(float(v) if v is not None and "decimal" in f.dataType.simpleString() else v for v, f in zip(r, schema)) for r in rows]
    return spark.createDataFrame(rows, plain).select(*[F.col(f.name).cast(f.dataType) for f in schema])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_table_survives_its_csv_export(spark, folder, tmp_path):
    export_tables(spark, table_folder(folder), deliveries.ALL_TABLES, str(tmp_path / "out"))
    back = import_tables(spark, str(tmp_path / "out"), deliveries.ALL_TABLES)
    for name, rows in back.items():
        want = without_empty_text(read_table(spark, table_folder(folder), name))
        assert normalized(rows.collect()) == normalized(want.collect()), name


def test_text_that_csv_must_quote(spark, tmp_path):
    # Made up for the test.
    texts = ['a "b" c', "a,b", "a\nb", "a\r\nb", "\r", "\\", '\\"', '"', " a ", "#a", "00501", "\ta", "''", '""', "null", "é "]
    rows = [(i, t, *(None,) * 8) for i, t in enumerate(texts)]
    table = {"customers_a": spark.createDataFrame(rows, CUSTOMERS).repartition(3)}
    export_tables(spark, table, ["customers_a"], str(tmp_path / "out"))
    back = import_tables(spark, str(tmp_path / "out"), ["customers_a"])["customers_a"].collect()
    assert {r.customer_id: r.customer_name for r in back} == dict(enumerate(texts))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_consolidation_equals_that_of_tables_without_empty_text(spark, folder):
    path = table_folder(folder)
    tables = {name: without_empty_text(read_table(spark, path, name)) for name in deliveries.ALL_TABLES}
    want = consolidation.consolidate_plan(spark, tables)
    got = deliveries.consolidate_csv(spark, path)
    assert got.dtypes == want.dtypes
    assert normalized(got.collect()) == normalized(want.collect())


def test_a_missing_export_fails_the_run(spark, tmp_path):
    export_tables(spark, small_tables(spark), deliveries.PRIMARY_TABLES, str(tmp_path))
    with pytest.raises(AnalysisException):
        deliveries.consolidate_exports(spark, str(tmp_path), str(tmp_path / "out"))


def loads(report):
    return {(r.load_number, r.table_name): (r.rows_in, r.accepted, r.rows_loaded, r.target_rows) for r in report.collect()}


def test_loading_the_same_files_again_adds_nothing(spark, tmp_path):
    def load(number, **rows):
        exports = str(tmp_path / f"exports{number}")
        export_tables(spark, small_tables(spark, **rows), deliveries.PRIMARY_TABLES, exports)
        return loads(deliveries.load_csv_exports(spark, exports, str(tmp_path / "root"), number))

    assert load(1) == {(1, "customers"): (2, True, 2, 2), (1, "products"): (1, True, 1, 1), (1, "sales"): (3, True, 3, 3)}
    assert load(2) == {(2, "customers"): (2, False, 0, 2), (2, "products"): (1, False, 0, 1), (2, "sales"): (3, False, 0, 3)}
    # New customers are accepted; one of the new sales has an unknown customer, so none is loaded.
    new = load(3, customers=(3,), sales=((20, 3, 5), (21, 4, 5)))
    assert new[3, "customers"] == (1, True, 1, 3) and new[3, "sales"] == (2, False, 0, 3)
    assert load(4, customers=(), sales=((20, 3, 5), (22, 1, 5)))[4, "sales"] == (2, True, 2, 5)


def test_load_csv_files_counts_records_not_lines(spark):
    path = table_folder("sf0.01")
    got = loads(deliveries.load_csv_files(spark, path))
    for table, name in (("customers_a", "customers"), ("products_a", "products"), ("purchases_a", "sales")):
        assert got[1, name][0] == got[2, name][0] == read_table(spark, path, table).count()
        assert got[2, name][2] == 0 and got[2, name][3] == got[1, name][3]


def test_repeating_a_delivery_changes_nothing(spark):
    t = small_tables(spark, sales=((10, 1, 5), (11, 9, 5), (12, None, 7)))
    first = [t["customers_a"], t["products_a"], t["purchases_a"]]
    late = [_typed(spark, [(9, *(None,) * 9)], CUSTOMERS), t["products_b"], t["purchases_b"]]

    def rows(tables):
        return [sorted(tuple(r) for r in tables[n].select("sale_id").collect()) for n in ("loaded", "waiting")]

    once = deliveries.deliver({}, 1, *first)
    assert rows(once) == [[(10,)], [(11,), (12,)]]
    assert {r.sale_id: r.missing for r in once["waiting"].collect()} == {11: "customer", 12: "both"}
    assert rows(deliveries.deliver(once, 2, *first)) == rows(once)
    then = deliveries.deliver(once, 2, *late)
    assert rows(then) == [[(10,), (11,)], [(12,)]]
    assert {r.sale_id: (r.first_delivery, r.loaded_in) for r in then["loaded"].collect()} == {10: (1, 1), 11: (1, 2)}


def test_published_tables_equal_their_reports_and_totals(spark, tmp_path):
    path, output = table_folder("odd"), str(tmp_path / "out")
    totals = {r.table_name: r for r in publishing.publish_reports(spark, path, output).collect()}
    tables = publishing.published(spark, output)
    assert set(totals) == set(tables) == set(publishing.PUBLISHED)
    for name, report in publishing.REPORTS.items():
        want = report(spark, path)
        assert tables[name].dtypes == want.dtypes
        assert normalized(tables[name].collect()) == normalized(want.collect()), name
    fact = consolidation.consolidate_plan(spark, path)
    assert normalized(tables["enriched_sales"].collect()) == normalized(fact.collect())
    for name, (_, revenue) in publishing.PUBLISHED.items():
        assert totals[name].row_count == tables[name].count()
        assert totals[name].control_total == (tables[name].agg(F.sum(revenue)).first()[0] if revenue else None)


def test_reports_over_merged_tables_do_not_merge_again(spark):
    sales = merged_sales(spark, publishing.merged_once(spark, small_tables(spark)))
    plan = sales._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert sorted(r.sale_id for r in sales.collect()) == [10, 11, 12]


def test_a_run_that_fails_halfway_leaves_the_old_tables_current(spark, tmp_path, monkeypatch):
    output = str(tmp_path / "out")
    publishing.publish(spark, small_tables(spark), output)

    def failing(spark, folder):
        raise OSError("made up for the test")

    monkeypatch.setitem(publishing.REPORTS, "cohort_activity", failing)
    more = small_tables(spark, customers=(1, 2, 3), sales=((10, 1, 5), (11, 2, 5), (12, 3, 5)))
    with pytest.raises(OSError):
        publishing.publish(spark, more, output)
    current = publishing.published(spark, output)
    assert current["customers"].count() == 2 and current["enriched_sales"].count() == 2
    assert current["sales_detail"].count() == 2
