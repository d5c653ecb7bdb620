"""Daily counts of events, devices and accounts on logs built here."""

from shopstream.plans import behavior
from shopstream.schemas import LOG_PAYLOADS
from shopstream.session import work_dir


def test_copies_count_once_and_whole_events_are_not_sorted(spark, capsys):
    # Made-up logs: payload 1 landed twice, payload 3 has no account.
    at = 1_772_409_600_000
    log = lambda i, mid, uid: (i, "n1", at + i, None, f'{{"type":"event","mid":"{mid}","evid":"coupon"{uid}}}')
    rows = [log(1, "m1", ',"uid":"u1"'), log(1, "m1", ',"uid":"u1"'), log(2, "m1", ',"uid":"u2"'), log(3, "m2", "")]
    base = work_dir(spark, "event-mix")
    spark.createDataFrame(rows, LOG_PAYLOADS).write.parquet(f"{base}/log_payloads.parquet")
    found = behavior.event_mix_daily(spark, base)
    assert [tuple(r) for r in found.collect()] == [("2026-03-02", "coupon", 3, 2, 2)]
    found.explain()
    assert "SortAggregate" not in capsys.readouterr().out
