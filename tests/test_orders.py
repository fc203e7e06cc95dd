import datetime as dt
import json
from decimal import Decimal

from mercato.plans import orders

D = dt.date


def test_milestones_keep_the_first_report_of_each_status(spark):
    at = lambda day, hour=4: dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)
    placed = dt.datetime(2025, 3, 1, 23, 30)
    lines = spark.createDataFrame(
        [
            ("O1", 1, "A@x.io ", placed, "PLACED", "f1", 1, at(2)),
            ("O1", 2, "a@x.io", placed, "placed", "f1", 2, at(2)),
            ("O1", 1, "a@x.io", placed, " shipped", "f2", 1, at(3)),
            ("O1", 1, "a@x.io", placed, "DELIVERED", "f3", 1, at(5)),
            ("O1", 1, "a@x.io", placed, "DELIVERED", "f4", 1, at(6)),
            ("O2", 1, None, placed, "CANCELLED", "f2", 2, at(3)),
        ],
        "order_id string, order_line bigint, customer_email string, ordered_at timestamp_ntz, order_status string,"
        " _file_name string, _file_row_number bigint, _loaded_at timestamp",
    )
    identity = spark.createDataFrame(
        [("C2", "EMAIL", "a@x.io"), ("C1", "EMAIL", "a@x.io"), ("C0", "LOYALTY", "a@x.io")],
        "customer_id string, identifier_type string, identifier_value string",
    )
    got = {r.order_id: tuple(r)[1:] for r in orders.fct_order_fulfilment(lines, identity).collect()}
    assert got["O1"] == ("C1", "DELIVERED", 2, D(2025, 3, 1), D(2025, 3, 3), D(2025, 3, 5), None, None, 4)
    assert got["O2"] == (None, "CANCELLED", 1, D(2025, 3, 1), None, None, D(2025, 3, 3), None, None)


def test_order_documents_nest_lines_and_survive_odd_text(spark):
    name = 'q"uo\nte é'  # made up to test escaping
    lines = spark.createDataFrame(
        [
            ("O1", 2, None, None, "S2", Decimal("1.00"), Decimal("5.00"), Decimal("0.50")),
            ("O1", 1, "W1", "SHIPPED", name, Decimal("2.00"), Decimal("3.25"), Decimal("0.00")),
            ("O2", 1, None, None, "S3", None, Decimal("1.00"), Decimal("0.00")),
        ],
        "order_id string, order_line bigint, web_customer_id string, order_status string, sku string,"
        " quantity decimal(10,2), unit_price decimal(12,2), discount_amount decimal(12,2)",
    )
    got = {r.order_id: r for r in orders.order_documents(lines).collect()}
    assert (got["O1"].item_count, got["O1"].order_total) == (2, Decimal("11.00"))
    assert json.loads(got["O1"].doc) == {
        "order_id": "O1", "channel": "web", "status": "SHIPPED", "customer": {"id": "W1"},
        "items": [{"sku": name, "qty": 2, "price": 3.25}, {"sku": "S2", "qty": 1, "price": 5}],
    }
    assert json.loads(got["O2"].doc) == {"order_id": "O2", "channel": "web", "customer": {}, "items": [{"sku": "S3", "price": 1}]}
    assert got["O2"].order_total is None
