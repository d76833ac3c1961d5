"""The weekly simulation against a plain replay, one product and week at a time."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from shelfwise import jobs
from shelfwise.operators import extracts, forecast, safety, stock
from shelfwise.plans import simulation
from shelfwise.sources.tables import SourceTables

PAIRS = (("mean", 7), ("rolling", 30), ("trend", 15))


def _order(need, packs):
    """Units bought for a need, from the sizes of the product's usable packs."""
    if need <= 0 or not packs:
        return need
    if need in packs or need < min(packs):
        return need if need in packs else min(packs)
    size = max(p for p in packs if p < need)
    return round(need / size) * size


def _replay(sales, t, origins):
    daily = defaultdict(dict)
    for row in sales.collect():
        daily[row.product_id][row.sale_date] = row.quantity
    packs = defaultdict(set)
    for row in t.pack_sizes.collect():
        if row.pack_size and row.pack_size > 0 and "neg" not in (row.pack_name or "").lower():
            packs[row.product_id].add(row.pack_size)
    opening = defaultdict(float)
    for row in stock.stock_extracts_at(t.stock_ledger, t.product_catalog, origins[:1]).collect():
        opening[row.product_id] += row.current_stock
    plans = {}
    for origin in origins:
        known = sales.where(f"sale_date <= DATE '{origin}'")
        least = {r.product_id: r.min_stock for r in safety.safety_stock(known, origin, 2, 2).collect()}
        plans[origin] = {r.product_id: (r, least.get(r.product_id, 0)) for r in forecast.forecast_all_methods(known, 60, 7).collect()}
    result = {}
    for method, coverage in PAIRS:
        for product in {p for plan in plans.values() for p in plan}:
            held, total = max(opening[product], 0), [0, 0, 0, 0]
            for origin in origins:
                ordered = 0
                if product in plans[origin]:
                    row, least = plans[origin][product]
                    need = max(math.ceil(((row[f"forecast_{method}"] or 0) * coverage + least) - held), 0)
                    ordered = _order(need, packs[product])
                    ordered = ordered if ordered >= 3 else 0
                sold = sum(q for day, q in daily[product].items() if origin < day <= origin + dt.timedelta(7))
                left = held + ordered - sold
                held = round(max(left, 0), 6)
                total = [a + b for a, b in zip(total, (ordered, sold, max(-left, 0), held))]
            result[method, coverage, product] = [*total[:3], total[3] / len(origins)]
    return result


@pytest.mark.parametrize("folder", ["odd"])
def test_simulation_equals_a_replay(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    t = SourceTables(spark, base)
    sales = jobs.sales_extract_job(spark, base)
    last = sales.agg({"sale_date": "max"}).first()[0]
    origins = [last - dt.timedelta(7 * j) for j in range(5, 0, -1)]
    rows = simulation.replenishment_simulation(
        sales, t.stock_ledger, t.product_catalog, extracts.packaging_extract(t.pack_sizes), PAIRS, origins
    ).collect()
    want = _replay(sales, t, origins)
    assert len(rows) == len(want)
    for row in rows:
        assert list(row[3:]) == pytest.approx(want[tuple(row[:3])], rel=1e-9, abs=1e-5), row


def test_no_sales_give_no_rows(spark, data_dir):
    t = SourceTables(spark, os.path.join(data_dir, "odd"))
    none = jobs.sales_extract_job(spark, os.path.join(data_dir, "odd")).where("false")
    packs = extracts.packaging_extract(t.pack_sizes)
    assert simulation.replenishment_simulation(none, t.stock_ledger, t.product_catalog, packs).count() == 0
