"""Dispute alerts from a stream of made-up events."""

import datetime as dt

from rodovia.schemas import DISPUTE_HOOK_SCHEMA
from rodovia.sources.tables import read_table
from rodovia.streaming.alerts import start_alert_stream


def at(hour):
    return dt.datetime(2024, 5, 1, hour)


def events(spark, *pairs):
    rows = [{"hook_id": f"h{i}", "order_id": order, "delivered_at": at(hour), "kind": "inquiry", "status": "open", "updated_at": at(hour)}
            for i, (order, hour) in enumerate(pairs)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in DISPUTE_HOOK_SCHEMA) for r in rows], DISPUTE_HOOK_SCHEMA)


def test_each_dispute_is_judged_once(spark, tmp_path):
    stored = [(1, "a", at(9)), (1, "b", at(12)), (1, "b", at(12)), (1, "c", at(11)), (2, "d", at(10)), (3, "e", None), (4, "f", at(20))]
    tickets = [spark.createDataFrame(stored, "ord_id long, seat_name string, res_departure_at timestamp_ntz")]
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "alerts", "checkpoint"))

    def land(*pairs):
        events(spark, *pairs).coalesce(1).write.mode("append").parquet(landing)
        start_alert_stream(spark, landing, lambda: tickets[0], table, checkpoint).awaitTermination()
        return sorted(tuple(r) for r in read_table(spark, table).collect())

    first = (1, at(10), at(11), 2)
    assert land((1, 11), (1, 10), (2, 10), (3, 10), (None, 10)) == [first]
    # Tickets bought later, repeated events and a restart without new events change nothing for judged disputes.
    tickets[0] = tickets[0].union(spark.createDataFrame([(2, "g", at(23))], tickets[0].schema))
    assert land((2, 12), (1, 12), (4, 13)) == [first, (4, at(13), at(20), 1)]
    start_alert_stream(spark, landing, lambda: tickets[0], table, checkpoint).awaitTermination()
    assert land((4, 14)) == [first, (4, at(13), at(20), 1)]
