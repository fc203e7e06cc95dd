from mercato.plans.web import checkout_funnel

HITS = (
    "user_pseudo_id string, event_name string, event_timestamp long, device struct<category: string>,"
    "event_params array<struct<key: string, value: struct<string_value: string, int_value: long>>>"
)


def hit(user, session, device, name, at):
    return (user, name, at, (device,), [("ga_session_id", (None, session))])


def test_steps_are_reached_in_order_of_time(spark):
    # made-up visits
    hits = [
        hit("a", 1, "mobile", "purchase", 1), hit("a", 1, "mobile", "view_item", 2), hit("a", 1, "mobile", "add_to_cart", 3), hit("a", 1, "mobile", "view_item", 4),
        *(hit("b", 1, "mobile", name, 5) for name in ("purchase", "begin_checkout", "add_to_cart", "view_item")),
        hit("c", None, None, "view_item", 1), hit("c", 2, None, "add_to_cart", 2), hit("d", 1, "tablet", "page_view", 1),
    ]
    found = checkout_funnel(spark.createDataFrame(hits + hits, HITS)).collect()
    assert {(r["device_category"], r["step"]): (r["event_name"], r["visits"], r["share_of_previous"]) for r in found} == {
        ("mobile", 1): ("view_item", 2, None), ("mobile", 2): ("add_to_cart", 2, 1.0),
        ("mobile", 3): ("begin_checkout", 1, 0.5), ("mobile", 4): ("purchase", 1, 1.0),
        (None, 1): ("view_item", 1, None), (None, 2): ("add_to_cart", 0, 0.0),
        (None, 3): ("begin_checkout", 0, None), (None, 4): ("purchase", 0, None),
        ("tablet", 1): ("view_item", 0, None), ("tablet", 2): ("add_to_cart", 0, None),
        ("tablet", 3): ("begin_checkout", 0, None), ("tablet", 4): ("purchase", 0, None),
    }
    assert len(found) == 12
    assert checkout_funnel(spark.createDataFrame([], HITS)).count() == 0
