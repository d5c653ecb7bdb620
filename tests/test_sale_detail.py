"""The sale-detail table and its stream, on small made-up change logs."""

import pytest

from shopstream.operators import orders as O
from shopstream.plans.orders import write_sale_detail
from shopstream.schemas import CHANGE_ENTRIES
from shopstream.session import work_dir
from shopstream.streaming import runner
from shopstream.streaming.sale_detail import read_sale_detail, run_sale_detail

START = 1_772_409_600_000


def change(seq, minute, table, kind="INSERT", **fields):
    return (seq, "shop", table, "ROWDATA", kind, START + 60_000 * minute, [[*fields.items()]])


ORDER = {"id": "o1", "user_id": "u1", "total_amount": "10", "create_time": "2026-03-02 10:00:00"}
LINE = {"id": "d1", "order_id": "o1", "sku_id": "s1", "sku_num": "2", "order_price": "5"}


@pytest.mark.parametrize("together", [True, False])
def test_buyer_as_of_the_sale_whatever_the_micro_batches(spark, together):
    # The change with seq 3 is committed after the sale with seq 5, and lands later.
    changes = [change(1, 0, "user_info", id="u1", user_level="1", gender="F"), change(4, 1, "order_info", **ORDER),
               change(5, 2, "order_detail", **LINE), change(3, 3, "user_info", "UPDATE", id="u1", user_level="2", gender="F"),
               change(6, 4, "user_info", "UPDATE", id="u1", user_level="3", gender="F")]
    folder, root = work_dir(spark, "landing-sales"), work_dir(spark, "sales")
    for rows in [changes] if together else [[row] for row in changes]:
        spark.createDataFrame(rows, CHANGE_ENTRIES).coalesce(1).write.mode("append").parquet(folder)
        run_sale_detail(spark, runner.change_log(spark, folder), root)
    found = read_sale_detail(spark, root).collect()
    assert [(r.detail_id, r.user_id, r.user_level) for r in found] == [("d1", "u1", "2")]


def test_sale_without_a_creation_day_keeps_its_empty_text(spark):
    entries = spark.createDataFrame([change(1, 0, "order_info", **{**ORDER, "create_time": " 10:00"}),
                                     change(2, 0, "order_detail", **LINE)], CHANGE_ENTRIES)
    rows = O.sale_detail(O.order_lines(entries), O.order_table(entries), O.user_table(entries))
    stored = write_sale_detail(rows, work_dir(spark, "sale-detail"))
    assert stored.collect() == rows.collect() and [r.create_date for r in stored.collect()] == [""]
