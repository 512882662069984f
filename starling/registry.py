"""Named jobs, each a function of (spark, folder of delivered tables)."""

from __future__ import annotations

from starling.plans import audits, history, ingest, loads, overlaps, repairs, reports
from starling.streaming import jobs as streams

JOBS = {
    "dim_branch_type1_merge": loads.dim_branch_merge,
    "dim_dealer_type1_merge": loads.dim_dealer_merge,
    "dim_model_type1_merge": loads.dim_model_merge,
    "dim_date_type1_merge": loads.dim_date_merge,
    "fact_sales_type1_merge": loads.fact_sales_merge,
    "dim_branch_initial_load": loads.dim_branch_initial,
    "dim_dealer_initial_load": loads.dim_dealer_initial,
    "dim_model_initial_load": loads.dim_model_initial,
    "dim_date_initial_load": loads.dim_date_initial,
    "fact_sales_initial_load": loads.fact_sales_initial,
    "star_initial_load": loads.star_initial,
    "star_refresh": loads.star_refresh,
    "star_restart_after_failure": loads.star_restart,
    "fact_repair_dedupe": loads.fact_repair,
    "fact_backfill_late_rows": loads.fact_backfill_late,
    "replay_daily_dim_loads": loads.replay_daily_branch,
    "rebuild_star_from_history": loads.rebuild_from_history,
    "gold_catalog_setup": loads.gold_catalog,
    "overlapping_loads": overlaps.overlapping_loads,
    "star_key_repair": repairs.star_key_repair,
    "lost_model_backfill": repairs.lost_model_backfill,
    "undo_and_reload_increment": repairs.undo_and_reload,
    "branch_history_star": history.branch_history_star,
    "reported_revenue_by_load": history.reported_revenue_by_load,
    "land_raw_to_staging": ingest.land_to_staging,
    "extract_increment_by_mark": ingest.extract_by_mark,
    "extract_by_arrival_time": ingest.extract_by_arrival,
    "backfill_extract_range": ingest.extract_range,
    "advance_mark": ingest.advance_mark,
    "silver_enrich": ingest.silver_from_feed,
    "silver_unify_ids": ingest.silver_with_one_spelling,
    "silver_validate_quarantine": ingest.validate_to_silver,
    "silver_partitioned_by_month": ingest.silver_by_month,
    "member_change_classes": audits.member_change_classes,
    "model_category_split": audits.model_category_split,
    "fact_grain_count": audits.fact_grain_count,
    "exact_duplicate_raw_rows": audits.exact_duplicate_rows,
    "member_name_conflicts": audits.member_name_conflicts,
    "late_rows_missed_by_mark": audits.late_rows_missed_by_mark,
    "fact_key_orphans": audits.fact_key_orphans,
    "dim_key_integrity_report": audits.dim_key_integrity,
    "batch_reconciliation": audits.batch_reconciliation,
    "fact_merge_changes": audits.fact_merge_changes,
    "load_history_summary": audits.load_history_summary,
    "model_category_mismatch": audits.model_category_mismatch,
    "dim_key_gaps": audits.dim_key_gaps,
    "id_variant_collisions": audits.id_variant_collisions,
    "member_name_history": audits.member_name_history,
    "dim_member_reconciliation": audits.dim_member_reconciliation,
    "fact_block_rewrite_plan": audits.fact_block_rewrite_plan,
    "star_refresh_by_arrival": loads.star_refresh_by_arrival,
    "revenue_by_branch": reports.revenue_by_branch,
    "revenue_by_category_month": reports.revenue_by_category_month,
    "top_dealers_per_branch": reports.top_dealers_per_branch,
    "top_models_by_units": reports.top_models_by_units,
    "daily_revenue_running_total": reports.daily_revenue_running_total,
    "monthly_revenue_growth": reports.monthly_revenue_growth,
    "branch_revenue_share": reports.branch_revenue_share,
    "dealer_branch_coverage": reports.dealer_branch_coverage,
    "revenue_per_unit_median_by_category": reports.revenue_per_unit_median,
    "denormalized_sales_view": reports.denormalized_sales,
    "revenue_rollup_category_model": reports.revenue_rollup_category_model,
    "refund_totals_by_branch": reports.refund_totals_by_branch,
    "member_activity_span": reports.member_activity_span,
    "dealer_monthly_rank": reports.dealer_monthly_rank,
    "weekday_revenue_profile": reports.weekday_revenue_profile,
    "approx_distinct_models_per_branch": reports.approx_models_per_branch,
    "approx_revenue_quantiles_by_category": reports.approx_revenue_quantiles,
    "heavy_hitter_branches": reports.heavy_hitter_branches,
    "approx_distinct_grains_per_month": reports.approx_grains_per_month,
    "stream_raw_to_silver": streams.raw_to_silver,
    "stream_extract_to_bronze": streams.extract_to_bronze,
    "stream_dim_branch_upsert": streams.dim_branch_upsert,
    "stream_fact_upsert": streams.fact_upsert,
    "stream_daily_revenue_late_cutoff": streams.daily_revenue_late_cutoff,
    "stream_late_row_quarantine": streams.late_row_quarantine,
    "stream_dedupe_resent_rows": streams.dedupe_resent_rows,
    "stream_branch_revenue_totals": streams.branch_revenue_totals,
}
