"""Names of the jobs and reports, for the command line and for scheduling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martlet.plans import acquisition, customers, funnel, loading, push, refresh, rfm, sales
from martlet.streaming import cohorts, orders, sessions

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "load_app_events": loading.load_app_events,
    "load_shop_orders": loading.load_shop_orders,
    "marts_first_build": refresh.marts_first_build,
    "daily_marts_refresh": refresh.daily_marts_refresh,
    "scan_event_range": push.scan_event_range_query,
    "extract_event_params": push.extract_event_params,
    "filter_app_traffic": push.filter_app_traffic,
    "flag_session_starts": push.flag_session_starts,
    "sessionize_events": push.sessionize_events,
    "select_push_opens": push.select_push_opens,
    "classify_actions": push.classify_actions,
    "push_action_pairs": push.push_action_pairs,
    "count_users_and_hits": push.count_users_and_hits,
    "push_attribution_mart": push.push_attribution_mart,
    "push_attribution_keyed": push.push_attribution_keyed,
    "push_attribution_incremental": push.push_attribution_incremental,
    "session_daily_summary": push.session_daily_summary,
    "session_length_distribution": push.session_length_distribution,
    "session_next_steps": push.session_next_steps,
    "push_open_daily_counts": push.push_open_daily_counts,
    "push_users_approx": push.push_users_approx,
    "form_contact_keys": acquisition.form_contact_keys,
    "collapse_forms": acquisition.collapse_forms,
    "first_promo_forms": acquisition.first_promo_forms,
    "match_forms_to_users": acquisition.match_forms_to_users,
    "install_identities": acquisition.install_identities,
    "distinct_installs": acquisition.distinct_installs,
    "union_install_feeds": acquisition.union_install_feeds,
    "first_installs": acquisition.first_installs,
    "users_with_first_install": acquisition.users_with_first_install,
    "user_attribution_mart": acquisition.user_attribution_mart,
    "attribution_source_summary": acquisition.attribution_source_summary,
    "acquisition_source_value": acquisition.acquisition_source_value,
    "acquisition_cohort_spend": acquisition.acquisition_cohort_spend,
    "promoter_performance": acquisition.promoter_performance,
    "scan_event_lookback": funnel.scan_event_lookback_query,
    "order_promo_flags": funnel.order_promo_flags,
    "event_order_flags": funnel.event_order_flags,
    "label_funnel_events": funnel.label_funnel_events,
    "first_week_cohort_events": funnel.first_week_cohort_events,
    "count_funnel_steps": funnel.count_funnel_steps,
    "cohort_funnel_mart": funnel.cohort_funnel_mart,
    "cohort_week_sizes": funnel.cohort_week_sizes,
    "cohort_funnel_approx": funnel.cohort_funnel_approx,
    "daily_active_devices_approx": funnel.daily_active_devices_approx,
    "rfm_metrics_as_of": rfm.rfm_metrics_as_of,
    "rfm_metrics_history": rfm.rfm_metrics_history,
    "user_snapshot_days": rfm.user_snapshot_days,
    "rfm_daily_snapshot": rfm.rfm_daily_snapshot,
    "rfm_history_mart": rfm.rfm_history_mart,
    "rfm_history_replace": rfm.rfm_history_replace,
    "rfm_segment_daily_counts": rfm.rfm_segment_daily_counts,
    "rfm_segment_transitions": rfm.rfm_segment_transitions,
    "rfm_segment_value": rfm.rfm_segment_value,
    "rfm_band_impact": rfm.rfm_band_impact,
    "delivered_orders": sales.delivered_orders,
    "order_lines": sales.order_lines,
    "previous_product_purchase": sales.previous_product_purchase,
    "delivered_order_sequence": sales.delivered_order_sequence,
    "active_products": sales.active_products,
    "product_subcategories": sales.product_subcategories,
    "category_dimension": sales.category_dimension,
    "enrich_order_lines": sales.enrich_order_lines,
    "lines_with_categories": sales.lines_with_categories,
    "first_sku_week": sales.first_sku_week,
    "sku_sales_mart": sales.sku_sales_mart,
    "sku_weekly_sales": sales.sku_weekly_sales,
    "category_weekly_sales": sales.category_weekly_sales,
    "repeat_purchase_share": sales.repeat_purchase_share,
    "sku_weekly_repeat_rate": sales.sku_weekly_repeat_rate,
    "order_local_calendar": sales.order_local_calendar,
    "push_conversion_to_purchase": customers.push_conversion_to_purchase,
    "push_response_by_segment": customers.push_response_by_segment,
    "acquisition_app_funnel": customers.acquisition_app_funnel,
    "linked_accounts": customers.linked_accounts,
    "purchase_tracking_audit": customers.purchase_tracking_audit,
    "buyer_retention_cohorts": customers.buyer_retention_cohorts,
    "product_affinity": customers.product_affinity,
    "welcome_offer_payback": customers.welcome_offer_payback,
    "repurchase_scores": customers.repurchase_scores,
    "sessionize_events_stream": sessions.sessionize_events_stream,
    "push_attribution_stream": sessions.push_attribution_stream,
    "cohort_funnel_stream": cohorts.cohort_funnel_stream,
    "order_lines_stream": orders.order_lines_stream,
    "first_install_stream": cohorts.first_install_stream,
    "rfm_metrics_stream": orders.rfm_metrics_stream,
}
