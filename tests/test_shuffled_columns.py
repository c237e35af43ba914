"""Lines are shuffled without columns that the result lacks, and as seldom as possible."""

import datetime as dt

import pytest

from basketry.operators import cleaning
from basketry.plans import deliveries, reports
from basketry.schema import CLEAN_COLUMNS, SOURCE_COLUMNS
from basketry.sources.versions import VersionedTables
from support import line, lines_frame

UNUSED = {"product_name", "loaded_at"}


@pytest.fixture()
def shuffled(monkeypatch):
    """The columns of each set of lines that is dealt out by key."""
    found, deduplicate = [], cleaning.deduplicate_lines

    def noted(raw, *arguments):
        found.append(set(raw.columns))
        return deduplicate(raw, *arguments)

    monkeypatch.setattr(cleaning, "deduplicate_lines", noted)
    return found


def test_names_matter_only_where_they_are_returned(spark):
    # Made-up lines that differ in their last columns alone.
    rows = [line("1", "2019-05-20", "A", name, "10.00", 2, "7", loaded=dt.datetime(2019, 6, day)) for name, day in (("Mug", 2), (None, 3), ("Cup", 1))]
    rows += [line("1", "2019-05-20", "A", "Ace", price, 2, "7") for price in ("11.00", "12.00")] + [line(None, None, None, "Tea", "1.00", 1, None)]
    raw = lines_frame(spark, rows)
    whole, nameless = cleaning.clean_sales(raw, None), cleaning.clean_sales(raw, None, names=False)
    assert whole.columns == list(CLEAN_COLUMNS)
    assert [r.product_name for r in whole.where("product_no = 'A'").collect()] == [None]
    assert nameless.columns == [c for c in CLEAN_COLUMNS if c != "product_name"]
    assert sorted(map(str, nameless.collect())) == sorted(map(str, whole.drop("product_name").collect()))


@pytest.mark.parametrize("report", [reports.pair_support, reports.customer_profile, reports.match_cancellations_to_sales])
def test_reports_shuffle_neither_names_nor_arrival_times(spark, hand, scratch_dir, shuffled, report):
    hand.write.parquet(f"{scratch_dir}/shop_lines.parquet")
    report(spark, scratch_dir)
    assert shuffled and not any(columns & UNUSED for columns in shuffled)


def test_deliveries_gather_lines_by_month_once(spark, hand, scratch_dir, shuffled, monkeypatch):
    gathered, hint = [], type(hand).hint
    monkeypatch.setattr(type(hand), "hint", lambda self, *arguments: gathered.append(set(self.columns)) or hint(self, *arguments))
    tables = VersionedTables(spark, f"{scratch_dir}/tables")
    deliveries.start_tables(hand, tables)
    deliveries.apply_delivery(lines_frame(spark, [line("201", "2019-01-09", "A", "Mug", "10.00", 2, "1")]), tables)
    assert shuffled == [set(SOURCE_COLUMNS)] * 2
    assert gathered == [{*SOURCE_COLUMNS, "year_month"}] * 2


def test_only_lines_that_may_repeat_are_dealt_out_by_key(spark, monkeypatch):
    # Made-up lines: every tenth is repeated with a later date and a lower price, and some keys have a NULL.
    rows = [line(str(i), "2019-05-20", None if i % 5 == 0 else "A", "Mug", "10.00", 2 if i % 3 else None, "7") for i in range(3000)]
    rows += [line(str(i), "2019-05-21", None if i % 5 == 0 else "A", "Mug", "9.00", 2 if i % 3 else None, "7") for i in range(0, 3000, 10)]
    raw = lines_frame(spark, rows)
    expected, dealt_out, deduplicate = sorted(map(str, cleaning.deduplicate_lines(raw).collect())), [], cleaning.deduplicate_lines
    monkeypatch.setattr(cleaning, "deduplicate_lines", lambda lines, *arguments: dealt_out.append(lines) or deduplicate(lines, *arguments))
    assert sorted(map(str, cleaning.drop_repeats(raw).collect())) == expected and len(expected) == 3000
    cleaning.clean_sales(raw)
    assert 600 <= dealt_out[0].count() < 620 and dealt_out[1].count() < 620
