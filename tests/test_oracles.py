"""Each report agrees with its independent SQL statement, run in DuckDB.

The statements in `basketry.plans.oracles` are written the plain way (global
windows, self-joins) and share no code with the Spark plans. Both run over the
same small tables: the smallest generated scale and a copy with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from basketry.plans import oracles, reports, streams
from support import compare, data_dir


def _checked_reports() -> dict[str, tuple]:
    found = {}
    for attr in dir(oracles):
        if not attr.endswith("_SQL"):
            continue
        name = attr[: -len("_SQL")].lower()
        report = getattr(reports, name, None) or getattr(streams, name, None)
        if report is not None:
            found[name] = (report, getattr(oracles, attr))
    return found


CHECKED = _checked_reports()
SCALES = ("odd", "sf0.001")


def test_every_report_family_is_checked():
    for name in ("build_clean_sales", "customer_segmentation", "cross_sell_recommendations", "cohort_retention"):
        assert name in CHECKED


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_report_matches_sql(spark, name, scale):
    tables = data_dir(scale)
    if not os.path.exists(os.path.join(tables, "shop_lines.parquet")):
        pytest.skip(f"no tables at {tables}")
    report, sql = CHECKED[name]
    problems = compare(report(spark, tables), tables, sql)
    assert not problems, "\n".join(problems)
