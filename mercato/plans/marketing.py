"""Marketing and customer analytics: touchpoints, multi-touch attribution,
return on ad spend, audiences, RFM segmentation and basket pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.keys import date_key, surrogate_key
from mercato.operators.joins import as_of_join, attach_scalars, lookback_join, lookup_or_default
from mercato.operators.ranking import global_position, ntile_from_position, percent_rank_from_rank
from mercato.sources.tables import materialize

TOUCH_TYPES = ("ad_click", "email_open", "page_view")
ATTRIBUTION_COLUMNS = [
    "attribution_model", "order_id", "customer_id", "ordered_at", "touchpoint_id", "touched_at", "channel",
    "campaign_id", "credit", "attributed_revenue",
]


def touchpoints(events: DataFrame, identity: DataFrame) -> DataFrame:
    """Marketing touches with an e-mail and a channel, tied to the customer owning that e-mail."""
    touches = events.where(
        F.col("customer_email").isNotNull() & F.col("channel").isNotNull() & F.col("event_type").isin(*TOUCH_TYPES)
    )
    emails = identity.where(F.col("identifier_type") == "EMAIL").select(
        F.col("identifier_value").alias("customer_email"), "customer_id"
    )
    return touches.join(emails, "customer_email", "inner").select(
        F.col("event_id").alias("touchpoint_id"),
        "customer_id",
        F.col("event_ts").alias("touched_at"),
        "event_type", "channel", "utm_source", "utm_medium",
        F.col("utm_campaign").alias("campaign_id"),
        "_loaded_at",
    )


def fct_marketing_touchpoint(touches: DataFrame, dim_customer: DataFrame, dim_campaign: DataFrame, dim_channel: DataFrame) -> DataFrame:
    f = as_of_join(
        touches, dim_customer.where(F.col("customer_id") != "-1"), "customer_id", "customer_id", "touched_at",
        {"customer_sk": "customer_sk"}, {"customer_sk": "-1"},
    )
    f = lookup_or_default(
        f, dim_campaign.where(F.col("campaign_sk") != "-1"), "campaign_id", "campaign_id",
        {"campaign_sk": "campaign_sk"}, {"campaign_sk": "-1"}, spread=["touchpoint_id"],
    )
    unattributed = dim_channel.where(F.col("channel_code") == "unattributed").select(F.col("channel_sk").alias("_un"))
    f = lookup_or_default(f, dim_channel, "channel", "channel_code", {"channel_sk": "channel_sk"}, spread=["touchpoint_id"])
    f = f.transform(lambda d: attach_scalars(d, unattributed)).withColumn("channel_sk", F.coalesce("channel_sk", "_un"))
    return f.select(
        "touchpoint_id", "customer_id", "customer_sk", "touched_at",
        date_key("touched_at").alias("date_key"),
        "event_type", "channel", "channel_sk", "campaign_id", "campaign_sk",
    )


def online_orders(unified: DataFrame) -> DataFrame:
    """Online orders with positive net: (order_id, customer_id, ordered_at, order_net)."""
    net = F.col("quantity") * F.col("unit_price") - F.col("discount_amount")
    return (
        unified.where(F.col("sales_channel") == "ONLINE")
        .groupBy(F.col("transaction_id").alias("order_id"), "customer_id")
        .agg(F.min("sold_at").alias("ordered_at"), F.sum(net).cast("decimal(14,2)").alias("order_net"))
        .where(F.col("order_net") > 0)
    )


def order_touchpoints(orders: DataFrame, touches: DataFrame, window_days: int = 7) -> DataFrame:
    """Each order paired with its customer's touches in the window before it; an
    order without touches keeps one 'unattributed' row."""
    t = touches.select("customer_id", "touchpoint_id", "touched_at", F.col("channel").alias("_ch"), "campaign_id")
    pairs = lookback_join(
        orders, t.withColumnRenamed("touched_at", "touched_at"), "customer_id", "ordered_at", "touched_at",
        window_days, ["touchpoint_id", "_ch", "campaign_id"],
    ).withColumnRenamed("_rts", "touched_at")
    minutes = (
        F.unix_timestamp(F.date_trunc("minute", F.col("ordered_at").cast("timestamp")))
        - F.unix_timestamp(F.date_trunc("minute", F.col("touched_at").cast("timestamp")))
    ) / 60
    return pairs.select(
        "order_id", "customer_id", "ordered_at", "order_net", "touchpoint_id", "touched_at",
        F.when(F.col("touchpoint_id").isNull(), F.lit("unattributed")).otherwise(F.col("_ch")).alias("channel"),
        "campaign_id",
        (minutes / 60).cast("double").alias("hours_before_order"),
    )


_ORDER = ["order_id", "customer_id"]


def credited_touches(pairs: DataFrame, half_life_hours: float = 48.0) -> DataFrame:
    """Credit and revenue of every touch under each attribution model, in one pass over the pairs.

    ``last_click`` gives the order to its latest touch, ``linear`` splits it evenly and
    ``time_decay`` halves a touch's weight for every ``half_life_hours`` before the order.
    """
    order = Window.partitionBy(*_ORDER)
    latest = order.orderBy(F.col("touched_at").desc_nulls_last(), F.col("touchpoint_id").asc_nulls_last())
    decay = F.pow(F.lit(0.5), F.col("hours_before_order") / F.lit(float(half_life_hours)))
    weighed = pairs.withColumn("_w", F.when(F.col("touchpoint_id").isNull(), F.lit(1.0)).otherwise(decay)).withColumns({
        "_rank": F.row_number().over(latest), "_n": F.count(F.lit(1)).over(order), "_share": F.col("_w") / F.sum("_w").over(order),
    })
    net, share = F.col("order_net"), F.col("_share")
    even = (F.lit(1).cast("decimal(20,10)") / F.col("_n")).cast("decimal(10,6)")

    def model(name: str, credit, revenue):
        return F.struct(
            F.lit(name).alias("attribution_model"), credit.cast("decimal(10,6)").alias("credit"), revenue.cast("decimal(14,2)").alias("attributed_revenue")
        )

    models = F.array(
        F.when(F.col("_rank") == 1, model("last_click", F.lit(1), net)),
        model("linear", even, net * even),
        model("time_decay", share, F.round(net.cast("double") * share, 2)),
    )
    touched = ["order_id", "customer_id", "ordered_at", "touchpoint_id", "touched_at", "channel", "campaign_id"]
    return weighed.select(*touched, F.inline(F.array_compact(models))).select("attribution_model", *touched, "credit", "attributed_revenue")


def attribution_last_click(pairs: DataFrame) -> DataFrame:
    return credited_touches(pairs).where("attribution_model = 'last_click'")


def attribution_linear(pairs: DataFrame) -> DataFrame:
    return credited_touches(pairs).where("attribution_model = 'linear'")


def attribution_time_decay(pairs: DataFrame, half_life_hours: float = 48.0) -> DataFrame:
    return credited_touches(pairs, half_life_hours).where("attribution_model = 'time_decay'")


def fct_attribution(pairs: DataFrame, half_life_hours: float = 48.0) -> DataFrame:
    return credited_touches(pairs, half_life_hours).select(
        surrogate_key("attribution_model", "order_id", "touchpoint_id").alias("attribution_key"),
        "attribution_model", "order_id", "customer_id",
        date_key("ordered_at").alias("order_date_key"),
        "ordered_at", "touchpoint_id", "touched_at",
        F.col("channel").alias("channel_code"),
        "campaign_id", "credit", "attributed_revenue",
    )


def roas_by_channel(attribution: DataFrame, ad_perf: DataFrame) -> DataFrame:
    revenue = attribution.groupBy(
        F.to_date("ordered_at").alias("report_date"), "attribution_model", "channel_code", "campaign_id"
    ).agg(
        F.sum("credit").cast("decimal(18,6)").alias("attributed_orders"),
        F.sum("attributed_revenue").cast("decimal(18,2)").alias("attributed_revenue"),
    )
    spend = ad_perf.groupBy(F.col("ad_date").alias("_d"), F.col("campaign_id").alias("_c")).agg(
        F.sum("spend").cast("decimal(18,2)").alias("spend"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("impressions").cast("bigint").alias("impressions"),
    )
    j = revenue.join(spend, (revenue["report_date"] == spend["_d"]) & (revenue["campaign_id"] == spend["_c"]), "left")
    roas = F.when(F.col("spend").isNull() | (F.col("spend") == 0), None).otherwise(
        F.col("attributed_revenue").cast("double") / F.col("spend").cast("double")
    )
    return j.select(
        "report_date", "attribution_model", "channel_code", "campaign_id", "attributed_orders", "attributed_revenue",
        "spend", "clicks", "impressions", roas.alias("roas"),
    )


def lapsed_high_value(fact: DataFrame, dim_customer: DataFrame, top_pct: float = 0.8, days: int = 30) -> DataFrame:
    """Consenting customers in the top fifth by lifetime net who have not bought for over ``days``."""
    per = materialize(fact.groupBy("customer_id").agg(
        F.sum("net_amount").cast("decimal(18,2)").alias("lifetime_net"), F.max("sale_date").alias("last_purchase_date")
    ))
    as_of = per.agg(F.max("last_purchase_date").alias("as_of_date"))
    ranked = global_position(per.where(F.col("customer_id") != "-1"), F.col("lifetime_net"), [F.col("customer_id")], method="rank")
    scored = ranked.withColumn("value_pct", percent_rank_from_rank(F.col("_pos"), F.col("_n"))).transform(lambda d: attach_scalars(d, as_of))
    lapsed = scored.where(
        (F.col("value_pct") >= top_pct) & (F.col("last_purchase_date") < F.date_sub(F.col("as_of_date"), days))
    )
    current = dim_customer.where(F.col("is_current") & F.col("marketing_consent")).select("customer_id", "email", "first_name")
    return lapsed.join(current, "customer_id", "inner").select(
        "customer_id", "email", "first_name", "lifetime_net", "last_purchase_date",
        F.datediff("as_of_date", "last_purchase_date").cast("bigint").alias("days_since_purchase"),
        "value_pct", "as_of_date",
    )


def rfm_segments(lines: DataFrame) -> DataFrame:
    """Recency, frequency and spend quintiles per loyalty member and a named segment."""
    as_of = lines.agg(F.max("sale_date").alias("as_of_date"))
    net = F.col("quantity") * F.col("unit_price") - F.col("discount_amount")
    per = (
        lines.where(F.col("loyalty_id").isNotNull())
        .groupBy("loyalty_id")
        .agg(
            F.max("sale_date").alias("_last"),
            F.count_distinct("transaction_id").alias("frequency"),
            F.sum(net).cast("decimal(18,2)").alias("monetary"),
        )
        .transform(lambda d: attach_scalars(d, as_of))
        .withColumn("recency_days", F.datediff("as_of_date", "_last").cast("bigint"))
    )
    per = materialize(per)
    tie = [F.col("loyalty_id").asc()]
    values = {"r": -F.col("recency_days"), "f": F.col("frequency"), "m": F.col("monetary")}
    scored = per
    for name, value in values.items():
        scored = global_position(scored, value, tie).withColumn(
            name, ntile_from_position(F.col("_pos"), F.col("_n"), 5)
        ).drop("_pos", "_n")
    m = scored
    R, Fq, M = F.col("r"), F.col("f"), F.col("m")
    segment = (
        F.when((R >= 4) & (Fq >= 4) & (M >= 4), "Champions")
        .when((R <= 2) & (M >= 4), "At risk - high value")
        .when((R >= 4) & (Fq <= 2), "New / promising")
        .when(R <= 2, "Hibernating")
        .otherwise("Loyal / needs attention")
    )
    return m.select("loyalty_id", "recency_days", "frequency", "monetary", "r", "f", "m", segment.alias("segment"), "as_of_date")


def rfm_summary(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(18,2)").alias("total_monetary"),
        F.avg("recency_days").cast("double").alias("avg_recency_days"),
    )


def basket_pairs(lines: DataFrame, days: int = 14, k: int = 10, start_items: int = 256) -> DataFrame:
    """The ``k`` SKU pairs bought together in the most store baskets of the last ``days``.

    Exact, with Apriori pruning: a pair occurs in at most as many baskets as
    its rarer item, so only pairs among the ``m`` most frequent items are
    counted; when the k-th pair count reaches the support of the items left
    out, no excluded pair can enter the top k. Otherwise ``m`` doubles. The
    per-basket pairing is therefore bounded by ``m`` items per basket.
    """
    latest = lines.agg(F.max("sale_date").alias("_max"))
    items = (
        lines.where(F.col("quantity") > 0)
        .transform(lambda d: attach_scalars(d, latest))
        .where(F.col("sale_date") > F.date_sub(F.col("_max"), days))
        .select("transaction_id", "sku")
        .where(F.col("sku").isNotNull())
        .distinct()
    )
    items = materialize(items)
    support = items.groupBy("sku").agg(F.count(F.lit(1)).alias("support"))
    ranked_items = materialize(global_position(support, -F.col("support"), [F.col("sku").asc()]))
    m = start_items
    while True:
        frequent = ranked_items.where(F.col("_pos") <= m).select("sku")
        cutoff = ranked_items.where(F.col("_pos") == m + 1).select("support").collect()
        left_out = cutoff[0][0] if cutoff else 0
        kept = items.join(frequent, "sku", "left_semi")
        a, b = kept.alias("a"), kept.alias("b")
        pairs = (
            a.join(b, (F.col("a.transaction_id") == F.col("b.transaction_id")) & (F.col("a.sku") < F.col("b.sku")))
            .groupBy(F.col("a.sku").alias("sku_a"), F.col("b.sku").alias("sku_b"))
            .agg(F.count(F.lit(1)).alias("baskets"))
        )
        top = pairs.orderBy(F.col("baskets").desc(), "sku_a", "sku_b").limit(k)
        if left_out == 0:
            return top
        kth = top.agg(F.min("baskets"), F.count(F.lit(1))).collect()[0]
        if kth[1] == k and kth[0] > left_out:
            return top
        m *= 2


def _staged_lines_cte() -> str:
    from mercato.sources.landing import STAGE_POS_LINES_SQL

    return f"stg AS ({STAGE_POS_LINES_SQL})"


# Independent SQL (DuckDB dialect): RFM quintiles and basket pairs over staged till lines.
RFM_SEGMENTS_SQL = "WITH " + _staged_lines_cte() + """,
last_day AS (SELECT max(sale_date) AS as_of_date FROM stg),
per AS (
  SELECT loyalty_id, (SELECT as_of_date FROM last_day) - max(sale_date) AS recency_days,
         count(DISTINCT transaction_id) AS frequency,
         sum(quantity * unit_price - discount_amount)::DECIMAL(18,2) AS monetary
  FROM stg WHERE loyalty_id IS NOT NULL GROUP BY loyalty_id),
scored AS (
  SELECT *, ntile(5) OVER (ORDER BY recency_days DESC, loyalty_id) AS r,
            ntile(5) OVER (ORDER BY frequency, loyalty_id) AS f,
            ntile(5) OVER (ORDER BY monetary, loyalty_id) AS m
  FROM per)
SELECT loyalty_id, recency_days::BIGINT AS recency_days, frequency, monetary, r::INT AS r, f::INT AS f, m::INT AS m,
  CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
       WHEN r <= 2 AND m >= 4 THEN 'At risk - high value'
       WHEN r >= 4 AND f <= 2 THEN 'New / promising'
       WHEN r <= 2 THEN 'Hibernating'
       ELSE 'Loyal / needs attention' END AS segment,
  (SELECT as_of_date FROM last_day) AS as_of_date
FROM scored
"""

BASKET_PAIRS_SQL = "WITH " + _staged_lines_cte() + """,
items AS (
  SELECT DISTINCT transaction_id, sku FROM stg
  WHERE quantity > 0 AND sku IS NOT NULL AND sale_date > (SELECT max(sale_date) FROM stg) - INTERVAL 14 DAY)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.sku < b.sku
GROUP BY ALL ORDER BY baskets DESC, sku_a, sku_b LIMIT 10
"""


def _on_fact(select: str) -> str:
    from mercato.plans.facts import FCT_SALES_LINE_CTES

    return "WITH " + FCT_SALES_LINE_CTES + select


_PAIRS_CTES = """
, orders AS (
  SELECT transaction_id AS order_id, customer_id, min(sold_at) AS ordered_at,
         sum(quantity * unit_price - discount_amount)::DECIMAL(14,2) AS order_net
  FROM unified WHERE sales_channel = 'ONLINE' GROUP BY transaction_id, customer_id
  HAVING sum(quantity * unit_price - discount_amount) > 0),
touches AS (
  SELECT e.event_id AS touchpoint_id, i.customer_id, e.event_ts AS touched_at, e.channel, e.utm_campaign AS campaign_id
  FROM stg_ev e JOIN identity i ON i.t = 'EMAIL' AND i.v = e.email
  WHERE e.email IS NOT NULL AND e.channel IS NOT NULL AND e.event_type IN ('ad_click', 'email_open', 'page_view')),
pairs AS (
  SELECT o.order_id, o.customer_id, o.ordered_at, o.order_net, t.touchpoint_id, t.touched_at,
         coalesce(t.channel, 'unattributed') AS channel, t.campaign_id,
         date_diff('minute', date_trunc('minute', t.touched_at), date_trunc('minute', o.ordered_at)) / 60.0 AS hours_before_order
  FROM orders o LEFT JOIN touches t
    ON t.customer_id = o.customer_id AND t.touched_at >= o.ordered_at - INTERVAL 7 DAY AND t.touched_at < o.ordered_at)
"""

ORDER_TOUCHPOINTS_SQL = _on_fact(_PAIRS_CTES + """
SELECT order_id, customer_id, ordered_at, order_net, touchpoint_id, touched_at, channel, campaign_id, hours_before_order FROM pairs
""")

ATTRIBUTION_TIME_DECAY_SQL = _on_fact(_PAIRS_CTES + """
, w AS (SELECT *, CASE WHEN touchpoint_id IS NULL THEN 1.0 ELSE pow(0.5, hours_before_order / 48.0) END AS wt FROM pairs)
SELECT 'time_decay' AS attribution_model, order_id, customer_id, ordered_at, touchpoint_id, touched_at, channel, campaign_id,
       (wt / sum(wt) OVER (PARTITION BY order_id, customer_id))::DECIMAL(10,6) AS credit,
       round(order_net::DOUBLE * wt / sum(wt) OVER (PARTITION BY order_id, customer_id), 2)::DECIMAL(14,2) AS attributed_revenue
FROM w
""")

LAPSED_HIGH_VALUE_SQL = _on_fact("""
, per AS (
  SELECT customer_id, sum(net_amount)::DECIMAL(18,2) AS lifetime_net, max(sale_date) AS last_purchase_date
  FROM fact WHERE customer_id <> '-1' GROUP BY customer_id),
ranked AS (
  SELECT *, percent_rank() OVER (ORDER BY lifetime_net) AS value_pct, (SELECT max(sale_date) FROM fact) AS as_of_date FROM per)
SELECT r.customer_id, c.email, c.first_name, r.lifetime_net, r.last_purchase_date,
       (r.as_of_date - r.last_purchase_date)::BIGINT AS days_since_purchase, r.value_pct, r.as_of_date
FROM ranked r JOIN stg_cust c ON c.customer_id = r.customer_id
WHERE r.value_pct >= 0.8 AND r.last_purchase_date < r.as_of_date - INTERVAL 30 DAY AND c.marketing_consent
""")
