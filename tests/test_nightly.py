"""Nights over a store of extracts against one run over all records."""

import datetime as dt
import os

import pytest

from shelfwise.plans import nightly, runs
from shelfwise.sources.tables import SourceTables

AS_OF = dt.date(2025, 10, 1)


def _rows(report):
    # Sums of doubles may differ in their last digits.
    return sorted(repr([f"{v:.9g}" if isinstance(v, float) else v for v in row]) for row in report.collect())


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return SourceTables(spark, os.path.join(data_dir, "odd"))


@pytest.fixture(scope="module")
def whole(tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("whole"))
    return _rows(runs.replenishment_run(tables, "mean", 7, folder, AS_OF))


@pytest.mark.parametrize("cutoff", [dt.datetime(2023, 1, 5, 12), dt.datetime(2025, 9, 20)])
def test_two_nights_equal_one_run(spark, tables, whole, scratch, cutoff):
    store, folder = f"{scratch}/store", f"{scratch}/reports"
    first = nightly.nightly_replenishment(tables, store, folder, cutoff, as_of=AS_OF, run_stamp="1")
    assert _rows(first) != whole
    assert _rows(nightly.nightly_replenishment(tables, store, folder, as_of=AS_OF, run_stamp="2")) == whole
    night = nightly.last_night(spark, store)
    assert not nightly.update_extracts(tables, store) and nightly.last_night(spark, store) == night
    if cutoff.year == 2025:
        # A later night without new records: nothing arrives, and the report stays.
        later = night.reached + dt.timedelta(1)
        assert _rows(nightly.nightly_replenishment(tables, store, folder, later, as_of=AS_OF, run_stamp="3")) == whole
