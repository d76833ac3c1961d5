"""Reference SQL for the jobs, in the DuckDB dialect.

Each ``.sql`` file beside an operator module states one result directly
from its definition (window functions, correlated subqueries, plain
``GROUP BY``), independently of the Spark code.  Files refer to each other
by name; :func:`compose` turns a file and everything it refers to into one
query with CTEs, filling ``@param@`` tokens.  The source tables are
expected as views under their own names.  Tests run these queries on small
tables and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).parent
_SQL_DIRS = (_ROOT / "operators" / "sql", _ROOT / "sources" / "sql", _ROOT / "plans" / "sql")

# Parameters of the planning queries (forecast days 45, 3 safety days, a
# 7-day coverage) and of the report run (forecast days 60, 2 safety days).
PLAN_PARAMS = {"days": "45", "method": "mean", "safety_days": "3.0", "coverage_days": "7"}
RUN_PARAMS = {"days": "60", "method": "mean", "safety_days": "2.0", "coverage_days": "7"}
METHODS = ("mean", "rolling", "weighted", "trend")
COVERAGES = (7, 15, 21, 30)

# The files-fed run reads the loaded feed rows in place of the two extracts.
FILE_INPUTS = {
    "sales_extract": "SELECT sale_date, product_id, quantity, total_amount FROM sales_csv_load",
    "purchases_extract": "SELECT purchase_date, product_id, supplier_name, quantity_purchased, "
    "total_amount FROM purchases_csv_load",
}


@lru_cache(maxsize=None)
def templates() -> dict[str, str]:
    """Every reference SQL file by name."""
    found = {}
    for folder in _SQL_DIRS:
        for path in sorted(folder.glob("*.sql")):
            found[path.stem] = path.read_text(encoding="utf-8")
    return found


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _references(sql: str, names: set[str]) -> list[str]:
    body = _strip_comments(sql)
    return [n for n in sorted(names) if re.search(rf"\b(?:FROM|JOIN)\s+{re.escape(n)}\b", body)]


def _fill(sql: str, params: dict[str, str]) -> str:
    for key, value in params.items():
        sql = sql.replace(f"@{key}@", value)
    if re.search(r"@\w+@", sql):
        raise ValueError(f"unfilled parameter in {sql[:80]!r}")
    return _strip_comments(sql).strip()


def compose(name: str, params: dict[str, str] | None = None, overrides: dict[str, str] | None = None) -> str:
    """One query computing ``name``, with what it refers to as CTEs."""
    params = params or PLAN_PARAMS
    sources = {**templates(), **(overrides or {})}
    names = set(sources)
    order: list[str] = []

    def visit(current: str, path: tuple[str, ...]) -> None:
        if current in order:
            return
        if current in path:
            raise ValueError(f"reference cycle through {current}")
        for dep in _references(sources[current], names - {current}):
            visit(dep, path + (current,))
        order.append(current)

    visit(name, ())
    ctes = [f"{dep} AS (\n{_fill(sources[dep], params)}\n)" for dep in order[:-1]]
    main = _fill(sources[name], params)
    if not ctes:
        return main
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{main}\n) AS result"


def _scenarios(params: dict[str, str], overrides: dict[str, str] | None = None) -> str:
    parts = []
    for method in METHODS:
        for coverage in COVERAGES:
            run = compose(
                "replenishment_plan",
                {**params, "method": method, "coverage_days": str(coverage)},
                overrides,
            )
            parts.append(
                f"SELECT '{method}' AS method, CAST({coverage} AS INTEGER) AS coverage_days, * "
                f"FROM (\n{run}\n) AS s"
            )
    return "\nUNION ALL\n".join(parts)


def _up_to(date: str, planned: str) -> dict[str, str]:
    """The sources as they were at the end of ``date``, and the safety stock as of ``planned``."""
    return {
        "every_sale": templates()["sales_extract"],
        "sales_extract": f"SELECT * FROM every_sale WHERE sale_date <= {date}",
        "every_purchase": templates()["purchases_extract_full_names"],
        "purchases_extract_full_names": f"SELECT * FROM every_purchase WHERE purchase_date <= {date}",
        "stock_ledger": f"SELECT * FROM main.stock_ledger WHERE moved_at < CAST({date} AS DATE) + 1",
        "safety_stock": "SELECT product_id, AVG(quantity) * @safety_days@ AS min_stock FROM sales_extract "
        f"WHERE sale_date > CAST(CAST({planned} AS DATE) - INTERVAL 2 MONTH AS DATE) GROUP BY product_id",
    }


def _replenishment_backtest(params: dict[str, str]) -> str:
    """Each of four weekly order plans, composed from the sources of its day."""
    parts = []
    for week in range(1, 5):
        origin = f"(SELECT MAX(sale_date) - {7 * week} FROM every_sale)"
        overrides = _up_to(origin, origin) | {"week_plan": templates()["replenishment_backtest"].replace("@origin@", origin)}
        parts.append(f"SELECT * FROM (\n{compose('week_plan', params, overrides)}\n) AS week_{week}")
    return "\nUNION ALL\n".join(parts)


def _report_history(params: dict[str, str], dates: tuple[str, ...] = ("2025-07-31", "2025-08-31", "2025-09-30")) -> str:
    reports = {
        date: compose("replenishment_plan", params, _up_to(f"DATE '{date}'", f"DATE '{date}'")) for date in dates
    }
    rows = [f"SELECT '{date.replace('-', '')}_0000' AS run_stamp, * FROM (\n{sql}\n) AS r" for date, sql in reports.items()]
    return compose("report_history", params, {"exported": "\nUNION ALL\n".join(rows)})


def reference_queries() -> dict[str, str]:
    """Reference SQL for every job whose result SQL can state."""
    plan = {k: compose(k) for k in (
        "sales_extract", "purchases_extract", "stock_extract", "packaging_extract",
        "sales_lines_join", "orphan_sales_lines", "purchase_lines_join", "orphan_purchase_lines",
        "product_movements", "ledger_balance", "site_stock", "site_catalog_conflicts",
        "supplier_name_collisions", "sales_csv_load", "sales_feed_quarantine",
        "purchases_csv_load", "purchase_feed_quarantine", "feed_daily_demand",
        "trailing_sales", "demand_forecast", "safety_stock", "purchase_unit_costs",
        "latest_supplier_price", "recent_best_supplier", "stale_products", "fallback_supplier",
        "best_supplier", "usable_packs", "pack_ladder", "units_needed", "fit_packs",
        "order_cost", "dropped_small_orders", "replenishment_plan", "report_column_widths",
        "stock_cover_days", "supplier_price_trend", "supplier_orders",
        "stockout_periods", "site_transfers", "purchase_savings", "abc_classes", "product_margins",
        "stock_value",
    ) if k in templates()}
    for method in METHODS:
        plan[f"forecast_{method}"] = compose("demand_forecast", {**PLAN_PARAMS, "method": method})
    plan["forecast_all_methods"] = compose("forecast_all_methods", {**PLAN_PARAMS, "days": "60"})
    plan["replenishment_run"] = compose("replenishment_plan", RUN_PARAMS)
    plan["replenishment_scenarios"] = _scenarios(RUN_PARAMS)
    plan["replenishment_from_files"] = compose("replenishment_plan", RUN_PARAMS, FILE_INPUTS)
    if "forecast_backtest" in templates():
        plan["forecast_backtest"] = compose("forecast_backtest", RUN_PARAMS)
        plan["forecast_method_choice"] = compose("forecast_method_choice", RUN_PARAMS)
    # Jobs that reach the same result through a file, a database, a stream
    # or an incremental merge.
    plan["nightly_replenishment"] = plan["replenishment_run"]
    plan["replenishment_from_forecast"] = compose(
        "replenishment_plan",
        PLAN_PARAMS,
        {
            "demand_forecast": "SELECT product_id, CASE WHEN COUNT(*) >= 3 THEN GREATEST(AVG(quantity) FILTER (r <= 3), 0) END AS forecast "
            "FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY sale_date DESC) AS r FROM sales_extract "
            "WHERE sale_date >= (SELECT MAX(sale_date) - 60 FROM sales_extract)) GROUP BY product_id"
        },
    )
    plan["replenishment_backtest"] = _replenishment_backtest(RUN_PARAMS)
    plan["report_history"] = _report_history(RUN_PARAMS)
    plan["products_csv_load"] = plan["stock_extract"]
    plan["packaging_csv_load"] = plan["packaging_extract"]
    plan["sales_feed_stream_ingest"] = plan["sales_csv_load"]
    plan["purchase_feed_stream_ingest"] = plan["purchases_csv_load"]
    plan["feed_daily_demand_stream"] = plan["feed_daily_demand"]
    plan["daily_sales_stream"] = plan["sales_extract"]
    plan["daily_sales_merge"] = plan["sales_extract"]
    plan["purchases_merge"] = plan["purchases_extract"]
    plan["stock_balance_stream"] = plan["ledger_balance"]
    plan["best_supplier_stream"] = plan["best_supplier"]
    return plan
