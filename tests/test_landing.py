"""Landing files load with declared types, null tokens and trimming, exactly once.

The landing rows are made up for the test, including a deliberately unparsable time.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from clientele.sources import landing
from clientele.sources.raw import RAW_TABLES, column_names


def _write_feed(folder: str, name: str, rows: list[dict]):
    os.makedirs(os.path.join(folder, name), exist_ok=True)
    cols = column_names(name)
    if name == "raw_clickstream":
        with open(os.path.join(folder, name, "part-0.json"), "w") as f:
            json.dump([{c: r.get(c) for c in cols} for r in rows], f)
        return
    with open(os.path.join(folder, name, "part-0.csv"), "w") as f:
        f.write(",".join(cols) + "\n")
        for r in rows:
            f.write(",".join(str(r.get(c, "")) for c in cols) + "\n")


def test_load_types_tokens_rejections_and_rerun(spark):
    root = tempfile.mkdtemp(prefix="landing-test-")
    files, raw = os.path.join(root, "files"), os.path.join(root, "raw")
    rows = {name: [] for name in RAW_TABLES}
    rows["raw_orders"] = [
        {"order_id": " O1 ", "customer_id": "C1", "order_date": "2025-03-01 10:00:00", "total_amount": " 12.50 ",
         "promo_code": "N/A", "channel": "NULL"},
        {"order_id": "O2", "customer_id": "null", "order_date": "", "total_amount": "7"},
        {"order_id": "O3", "customer_id": "C3", "order_date": "not a time", "total_amount": "1"},
    ]
    rows["raw_clickstream"] = [
        {"event_id": "E1", "event_timestamp": "2025-03-01 10:00:00", "dwell_time_seconds": 5, "customer_id": "null"},
        {"event_id": "E2", "event_timestamp": "2025-03-01 10:00:01", "customer_id": ""},
    ]
    for name, rs in rows.items():
        _write_feed(files, name, rs)
    counts = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in landing.load_raw_feeds(spark, files, raw).collect()}
    assert counts["raw_orders"] == (2, 1)
    assert counts["raw_clickstream"] == (2, 0)
    orders = {r.order_id: r for r in spark.read.parquet(f"{raw}/raw_orders.parquet").collect()}
    assert set(orders) == {"O1", "O2"}
    o1 = orders["O1"]
    assert (float(o1.total_amount), o1.promo_code, o1.channel) == (12.5, None, None)
    assert orders["O2"].customer_id is None and orders["O2"].order_date is None
    assert o1._source_file.endswith("part-0.csv")
    events = spark.read.parquet(f"{raw}/raw_clickstream.parquet")
    assert events.where("customer_id IS NULL").count() == 2
    again = {r.table_name: r.rows_loaded for r in landing.load_raw_feeds(spark, files, raw).collect()}
    assert set(again.values()) == {0}
    audit = spark.read.parquet(f"{raw}/audit_log")
    assert audit.count() == 14 and audit.select("audit_id").distinct().count() == 14


def test_a_rerun_opens_no_known_file(spark, tmp_path, monkeypatch):
    """One file has valid rows, one only rejected ones, one none at all; a load dies after its append."""
    cols = column_names("raw_orders")
    folder, raw = tmp_path / "files" / "raw_orders", str(tmp_path / "raw")
    folder.mkdir(parents=True)

    def land(name, *rows):
        lines = [",".join(cols), *(",".join(row.get(c, "") for c in cols) for row in rows)]
        (folder / name).write_text("\n".join(lines) + "\n")

    def load():
        opened = []
        read = landing.read_csv
        with monkeypatch.context() as patch:
            patch.setattr(landing, "read_csv", lambda spark, paths, schema: opened.extend(paths) or read(spark, paths, schema))
            row = landing.load_feed(spark, "raw_orders", str(tmp_path / "files"), raw).first()
        return (row.rows_loaded, row.rows_rejected), sorted(os.path.basename(path) for path in opened)

    land("good.csv", {"order_id": "O1", "customer_id": "C1"})
    land("bad one.csv", {"order_id": "O2", "order_date": "not a time"})
    land("empty.csv")
    assert load() == ((1, 1), ["bad one.csv", "empty.csv", "good.csv"])
    assert load() == ((0, 0), [])
    land("later.csv", {"order_id": "O3", "customer_id": "C1"})

    appended = []
    append = landing.append_table

    def dies(df, path):
        if len(appended) == 2:
            raise RuntimeError("stopped")
        appended.append(path)
        append(df, path)

    with monkeypatch.context() as patch:
        patch.setattr(landing, "append_table", dies)
        with pytest.raises(RuntimeError, match="stopped"):
            landing.load_feed(spark, "raw_orders", str(tmp_path / "files"), raw)
    assert load() == ((0, 0), [])
    assert sorted(r.order_id for r in spark.read.parquet(f"{raw}/raw_orders.parquet").collect()) == ["O1", "O3"]
