from __future__ import annotations

import glob

from basketry.operators import cleaning
from basketry.sources.tables import write_clean_table


def test_a_month_is_written_to_one_file_however_many_tasks_hold_it(spark, hand, scratch_dir):
    sales = cleaning.clean_sales(hand)
    write_clean_table(sales.repartition(7), scratch_dir)
    assert len(glob.glob(f"{scratch_dir}/year_month=*/*.parquet")) == sales.select("year_month").distinct().count()
