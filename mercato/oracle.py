"""Independent SQL statements of job results, kept beside the jobs, gathered by job name."""

from mercato.plans.dimensions import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, SCD2_APPLY_SNAPSHOT_SQL
from mercato.plans.facts import FCT_SALES_LINE_SQL
from mercato.plans.logs import QUERY_HOTSPOTS_SQL, USAGE_ROLLUP_SQL
from mercato.plans.marketing import (
    ATTRIBUTION_TIME_DECAY_SQL, BASKET_PAIRS_SQL, LAPSED_HIGH_VALUE_SQL, ORDER_TOUCHPOINTS_SQL, RFM_SEGMENTS_SQL,
)
from mercato.plans.quality import FRESHNESS_SQL, RECONCILE_POS_SQL, UNKNOWN_MEMBER_RATE_SQL
from mercato.plans.reports import (
    DAILY_MARGIN_SQL, DAILY_REGION_SALES_SQL, MONTH_BY_REGION_SQL, MONTHLY_CUSTOMERS_SQL, PRICING_SUMMARY_SQL,
    STORE_DAILY_RANK_SQL, WEEKLY_STORE_SALES_SQL,
)
from mercato.plans.staging import (
    STAGE_ADS_SQL, STAGE_CONTROL_TOTALS_SQL, STAGE_CUSTOMER_CHANGES_SQL, STAGE_CUSTOMERS_SQL, STAGE_INVENTORY_SQL,
    STAGE_REVIEWS_SQL,
)
from mercato.plans.vault import CHANGE_FEED_CUSTOMERS_SQL, VAULT_HUB_CUSTOMER_SQL
from mercato.plans.web import PARAM_FREQUENCY_SQL, TRAFFIC_REVENUE_SQL
from mercato.sources.landing import CHECK_UNIQUE_KEYS_SQL, LOAD_AUDIT_SQL, SCAN_LANDING_SQL, STAGE_POS_LINES_SQL

ORACLE_SQL: dict[str, str] = {
    "pricing_summary": PRICING_SUMMARY_SQL,
    "query_hotspots": QUERY_HOTSPOTS_SQL,
    "usage_rollup": USAGE_ROLLUP_SQL,
    "param_frequency": PARAM_FREQUENCY_SQL,
    "traffic_revenue": TRAFFIC_REVENUE_SQL,
    "stage_control_totals": STAGE_CONTROL_TOTALS_SQL,
    "stage_inventory": STAGE_INVENTORY_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "stage_pos_lines": STAGE_POS_LINES_SQL,
    "scan_landing": SCAN_LANDING_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "basket_pairs": BASKET_PAIRS_SQL,
    "store_daily_rank": STORE_DAILY_RANK_SQL,
    "fct_sales_line": FCT_SALES_LINE_SQL,
    "daily_margin": DAILY_MARGIN_SQL,
    "daily_region_sales": DAILY_REGION_SALES_SQL,
    "weekly_store_sales": WEEKLY_STORE_SALES_SQL,
    "month_by_region": MONTH_BY_REGION_SQL,
    "monthly_customers": MONTHLY_CUSTOMERS_SQL,
    "reconcile_pos": RECONCILE_POS_SQL,
    "unknown_member_rate": UNKNOWN_MEMBER_RATE_SQL,
    "order_touchpoints": ORDER_TOUCHPOINTS_SQL,
    "attribution_time_decay": ATTRIBUTION_TIME_DECAY_SQL,
    "lapsed_high_value": LAPSED_HIGH_VALUE_SQL,
    "freshness": FRESHNESS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "scd2_apply_snapshot": SCD2_APPLY_SNAPSHOT_SQL,
    "stage_ads": STAGE_ADS_SQL,
    "stage_customer_changes": STAGE_CUSTOMER_CHANGES_SQL,
    "stage_customers": STAGE_CUSTOMERS_SQL,
    "stage_reviews": STAGE_REVIEWS_SQL,
    "vault_hub_customer": VAULT_HUB_CUSTOMER_SQL,
    "change_feed_customers": CHANGE_FEED_CUSTOMERS_SQL,
}
