"""Monthly state ranks of customers, checked against a brute-force count on
hand-built tables with ties, a null state, a hot state, orphans and copies."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from ledgerline.plans.reports import customer_state_rank_history
from ledgerline.schemas import CUSTOMERS, PRODUCTS, SALES, SALES_STAMPED


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def _customer(cid, state):
    # Names made up for the test.
    return (cid, f"customer {cid}", None, None, None, None, state, None, None, None)


def _sale(sid, cid, day, amount, status="Completed"):
    value = None if amount is None else Decimal(amount)
    return (sid, cid, 1, dt.datetime(2025, 1, 1) + dt.timedelta(days=day), 1, value, value, "Cash", status)


def _brute_force(customers, sales):
    state = {c[0]: c[6] for c in customers}
    spend = defaultdict(lambda: [0, Decimal(0), False])
    for s in sales:
        if s[8] != "Completed" or s[1] not in state:
            continue
        cell = spend[(s[3].strftime("%Y-%m"), s[1])]
        cell[0] += 1
        if s[6] is not None:
            cell[1] += s[6]
            cell[2] = True
    value = {k: (v[1] if v[2] else None) for k, v in spend.items()}
    rank = {}
    for (month, cid), v in value.items():
        peers = [w for (m, c), w in value.items() if m == month and state[c] == state[cid]]
        above = [w for w in peers if w is not None and (v is None or w > v)]
        rank[(month, cid)] = 1 + len(above)
    out = {}
    for (month, cid), r in rank.items():
        earlier = sorted(m for (m, c) in rank if c == cid and m < month)
        prev = rank[(earlier[-1], cid)] if earlier else None
        out[(month, cid)] = (spend[(month, cid)][0], value[(month, cid)], r, prev, None if prev is None else prev - r)
    return out


def test_rank_history_matches_brute_force(spark, tmp_path):
    folder = str(tmp_path)
    customers = [_customer(i, "CA") for i in range(1, 10)] + [_customer(10, "NY"), _customer(11, None), _customer(12, None)]
    sales = [
        _sale(1, 1, 0, "100.00"), _sale(2, 2, 3, "60.00"), _sale(3, 2, 4, "40.00"),
        _sale(4, 3, 5, "50.00"), _sale(5, 4, 6, "999.00", "Pending"), _sale(6, 10, 7, "70.00"),
        _sale(7, 11, 8, "20.00"), _sale(8, 12, 9, "20.00"), _sale(9, 13, 9, "500.00"),
        _sale(10, 9, 10, None),
    ]
    sales += [_sale(20 + i, i, 11, "30.00") for i in range(5, 9)]
    sales += [_sale(40, 3, 35, "200.00"), _sale(41, 1, 36, "100.00"), _sale(42, 2, 37, "10.00"), _sale(43, 9, 38, "5.00")]
    sales += [_sale(50, 2, 70, "1.00"), _sale(51, 11, 71, None)]
    copies = [_sale(60, 8, 72, "3.00")] * 3 + [_sale(1, 1, 0, "100.00")]
    _write(spark, folder, "customers_a", customers[:6], CUSTOMERS)
    _write(spark, folder, "customers_b", customers[6:] + [customers[6]], CUSTOMERS)
    _write(spark, folder, "products_a", [], PRODUCTS)
    _write(spark, folder, "products_b", [], PRODUCTS)
    _write(spark, folder, "purchases_a", [s + (None,) for s in sales], SALES_STAMPED)
    _write(spark, folder, "purchases_b", copies, SALES)
    expected = _brute_force(customers, sales + [copies[0]])
    got = {
        (r["month"], r["customer_id"]): (
            r["monthly_orders"], r["monthly_spent"], r["state_rank"], r["previous_state_rank"], r["rank_change"]
        )
        for r in customer_state_rank_history(spark, folder).collect()
    }
    assert got == expected
    assert got[("2025-02", 3)][2:] == (1, 3, 2)
    assert got[("2025-01", 11)][2] == got[("2025-01", 12)][2] == 1
