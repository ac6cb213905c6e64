"""Map each plan that can be expressed in SQL to its reference query."""

from tillstream.plans import (
    app_log,
    app_log_sql,
    changes,
    changes_sql,
    daily_active,
    daily_active_sql,
    movies,
    movies_sql,
    orders,
    orders_sql,
    profiles,
    profiles_sql,
    sales,
    sales_sql,
    traffic,
    traffic_sql,
    whole_warehouse,
    whole_warehouse_sql,
)

REFERENCE_SQL = {
    app_log.log_pages: app_log_sql.LOG_PAGES,
    app_log.log_displays: app_log_sql.LOG_DISPLAYS,
    app_log.log_actions: app_log_sql.LOG_ACTIONS,
    app_log.log_starts: app_log_sql.LOG_STARTS,
    app_log.log_errors: app_log_sql.LOG_ERRORS,
    app_log.log_rejects: app_log_sql.LOG_REJECTS,
    app_log.log_split_stream: app_log_sql.LOG_SPLIT_STREAM,
    app_log.read_from_saved_offsets: app_log_sql.READ_FROM_SAVED_OFFSETS,
    app_log.ingest_progress: app_log_sql.INGEST_PROGRESS,
    app_log.display_click_through: app_log_sql.DISPLAY_CLICK_THROUGH,
    app_log.launch_health_by_version: app_log_sql.LAUNCH_HEALTH_BY_VERSION,
    app_log.abandoned_cart_items: app_log_sql.ABANDONED_CART_ITEMS,
    changes.change_route_stream: changes_sql.CHANGE_ROUTE_STREAM,
    changes.change_route_audit: changes_sql.CHANGE_ROUTE_AUDIT,
    changes.user_dimension_merge: changes_sql.USER_DIMENSION_MERGE,
    changes.user_dimension_history: changes_sql.USER_DIMENSION_HISTORY,
    changes.entry_live_dimension_lookup: changes_sql.ENTRY_LIVE_DIMENSION_LOOKUP,
    changes.dimension_gaps: changes_sql.DIMENSION_GAPS,
    daily_active.dau_table_stream: daily_active_sql.DAU_TABLE_STREAM,
    daily_active.raw_log_to_dau_dashboard: daily_active_sql.RAW_LOG_TO_DAU_DASHBOARD,
    daily_active.dau_backfill: daily_active_sql.DAU_BACKFILL,
    daily_active.daily_table_upsert: daily_active_sql.DAILY_TABLE_UPSERT,
    daily_active.daily_first_entry_stream: daily_active_sql.DAILY_FIRST_ENTRY_STREAM,
    daily_active.dau_stage_counts: daily_active_sql.DAU_STAGE_COUNTS,
    daily_active.dau_state_restore: daily_active_sql.DAU_STATE_RESTORE,
    daily_active.dau_realtime: daily_active_sql.DAU_REALTIME,
    daily_active.dau_by_segment: daily_active_sql.DAU_BY_SEGMENT,
    daily_active.device_retention: daily_active_sql.DEVICE_RETENTION,
    daily_active.new_device_flag_repair: daily_active_sql.NEW_DEVICE_FLAG_REPAIR,
    orders.order_wide_stream: orders_sql.ORDER_WIDE_STREAM,
    orders.order_wide_backfill: orders_sql.ORDER_WIDE_BACKFILL,
    orders.changes_to_order_wide: orders_sql.CHANGES_TO_ORDER_WIDE,
    orders.changes_to_item_sales: orders_sql.CHANGES_TO_ITEM_SALES,
    orders.changes_order_backfill: orders_sql.CHANGES_ORDER_BACKFILL,
    orders.order_join_expired_stream: orders_sql.ORDER_JOIN_EXPIRED_STREAM,
    orders.order_current_state: orders_sql.ORDER_CURRENT_STATE,
    orders.unpaid_order_alerts_stream: orders_sql.UNPAID_ORDER_ALERTS_STREAM,
    orders.order_header_decode: orders_sql.ORDER_HEADER_DECODE,
    orders.order_line_decode: orders_sql.ORDER_LINE_DECODE,
    orders.order_status_transitions: orders_sql.ORDER_STATUS_TRANSITIONS,
    orders.order_match_status: orders_sql.ORDER_MATCH_STATUS,
    orders.order_amount_reconciliation: orders_sql.ORDER_AMOUNT_RECONCILIATION,
    orders.order_pairing_waits: orders_sql.ORDER_PAIRING_WAITS,
    orders.net_revenue_by_day: orders_sql.NET_REVENUE_BY_DAY,
    whole_warehouse.whole_warehouse_stream: whole_warehouse_sql.WHOLE_WAREHOUSE_STREAM,
    whole_warehouse.deleted_user_erasure: whole_warehouse_sql.DELETED_USER_ERASURE,
    sales.stats_by_item_gender: sales_sql.STATS_BY_ITEM_GENDER,
    sales.stats_by_item_age: sales_sql.STATS_BY_ITEM_AGE,
    sales.item_amount_top_buckets: sales_sql.ITEM_AMOUNT_TOP_BUCKETS,
    sales.detail_by_item: sales_sql.DETAIL_BY_ITEM,
    sales.detail_by_item_export: sales_sql.DETAIL_BY_ITEM_EXPORT,
    sales.sales_rollup: sales_sql.SALES_ROLLUP,
    sales.sales_running_total_stream: sales_sql.SALES_RUNNING_TOTAL_STREAM,
    sales.top_products_by_province: sales_sql.TOP_PRODUCTS_BY_PROVINCE,
    sales.order_channel_attribution: sales_sql.ORDER_CHANNEL_ATTRIBUTION,
    sales.active_user_conversion: sales_sql.ACTIVE_USER_CONVERSION,
    sales.buyer_value_scores: sales_sql.BUYER_VALUE_SCORES,
    sales.products_bought_together: sales_sql.PRODUCTS_BOUGHT_TOGETHER,
    sales.frequent_baskets: sales_sql.FREQUENT_BASKETS,
    traffic.page_traffic_windows_stream: traffic_sql.PAGE_TRAFFIC_WINDOWS_STREAM,
    traffic.trending_products_stream: traffic_sql.TRENDING_PRODUCTS_STREAM,
    traffic.device_sessions_stream: traffic_sql.DEVICE_SESSIONS_STREAM,
    traffic.visit_summary: traffic_sql.VISIT_SUMMARY,
    traffic.page_transitions: traffic_sql.PAGE_TRANSITIONS,
    traffic.purchase_funnel: traffic_sql.PURCHASE_FUNNEL,
    traffic.arrival_lateness: traffic_sql.ARRIVAL_LATENESS,
    traffic.burst_devices: traffic_sql.BURST_DEVICES,
    traffic.top_search_terms: traffic_sql.TOP_SEARCH_TERMS,
    traffic.keyword_sales: traffic_sql.KEYWORD_SALES,
    traffic.keyword_relevance_rank: traffic_sql.KEYWORD_RELEVANCE_RANK,
    movies.movie_requests_apply_stream: movies_sql.MOVIE_REQUESTS_APPLY_STREAM,
    movies.movie_live_reads_stream: movies_sql.MOVIE_LIVE_READS_STREAM,
    movies.movie_bulk_upsert: movies_sql.MOVIE_BULK_UPSERT,
    movies.movie_partial_update: movies_sql.MOVIE_PARTIAL_UPDATE,
    movies.movie_update_by_query: movies_sql.MOVIE_UPDATE_BY_QUERY,
    movies.movie_delete_by_id: movies_sql.MOVIE_DELETE_BY_ID,
    movies.movie_get_by_id: movies_sql.MOVIE_GET_BY_ID,
    movies.movie_failed_updates: movies_sql.MOVIE_FAILED_UPDATES,
    movies.movie_filtered_search: movies_sql.MOVIE_FILTERED_SEARCH,
    movies.actor_top_scores: movies_sql.ACTOR_TOP_SCORES,
    profiles.message_field_profile: profiles_sql.MESSAGE_FIELD_PROFILE,
    profiles.hot_keys: profiles_sql.HOT_KEYS,
}
