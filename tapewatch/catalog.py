"""Registry of queries over a directory of standard tables. Each takes (spark, data_dir)."""

from tapewatch.models import abuse, deviations, market, peer_groups, volume
from tapewatch.plans import (
    activity,
    alert_reports,
    archive,
    backtests,
    coordination,
    deliveries,
    detection,
    feed_health,
    history,
    investigation,
    messages,
    readers,
    triage,
    verdicts,
)
from tapewatch.streaming import (
    cases,
    escalation,
    ingest,
    intake,
    lateness,
    mid_jumps,
    quote_tables,
    resends,
    surveillance,
    windows,
)
from tapewatch.streaming import detection as stream_detection
from tapewatch.streaming import triage as stream_triage

TOPICS = {
    "Detection": [
        stream_detection.detect_alerts_stream,
        detection.detect_alerts_batch,
        detection.alert_history_merge,
        stream_detection.prompt_alerts_stream,
        detection.price_deviation_alerts,
        detection.no_recent_quote_alerts,
        detection.volume_spike_alerts,
        detection.execution_quote_pairs,
        stream_detection.execution_quote_matches_stream,
        history.late_data_alert_corrections,
        surveillance.market_to_ledger,
        surveillance.trade_to_ledger_trace,
    ],
    "Messages": [
        ingest.quote_ingest_stream,
        ingest.execution_ingest_stream,
        ingest.alert_ingest_stream,
        messages.publish_market_messages,
        messages.rejected_messages,
        resends.execution_dedup_stream,
        archive.execution_archive_merge,
    ],
    "Triage": [
        stream_triage.triage_cycles_stream,
        stream_triage.triage_once,
        stream_triage.unread_alerts_to_ledger,
        triage.triage_alerts_batch,
        triage.paged_backlog_triage,
        triage.triage_cycle_summary,
        triage.alert_routing_audit,
        triage.alert_read_delays,
        readers.read_new_alerts,
        readers.read_and_commit_pages,
        readers.next_alert_page,
        readers.reader_lag,
        cases.alert_case_upsert,
        escalation.alert_incidents_stream,
        escalation.spike_then_deviation_stream,
        escalation.urgent_cooldown_stream,
    ],
    "Delivery": [
        intake.notification_intake,
        deliveries.ledger_listing,
        deliveries.delivery_status_labels,
        deliveries.delivery_ledger_reconciliation,
        deliveries.resend_failed_deliveries,
        deliveries.delivery_failure_runs,
    ],
    "Investigation": [
        investigation.prevailing_quote_match,
        investigation.superseded_quote_alerts,
        investigation.no_quote_causes,
        investigation.alert_evidence_bundles,
        investigation.flagged_execution_markouts,
        activity.sliding_volume_spikes,
        activity.volume_spike_episodes,
        activity.resend_inflated_spikes,
        activity.security_daily_scorecard,
        coordination.co_spike_groups,
    ],
    "Market views": [
        windows.quote_window_counts_stream,
        windows.price_bars_stream,
        windows.quote_flood_stream,
        quote_tables.quote_running_counts_stream,
        quote_tables.latest_quote_stream,
        mid_jumps.mid_jump_stream,
    ],
    "Feed health": [
        feed_health.feed_quality_report,
        feed_health.feed_idle_periods,
        feed_health.lateness_tolerance_audit,
        feed_health.id_collision_audit,
        feed_health.quote_coverage,
        feed_health.quote_counts_batch,
        lateness.late_execution_counts_stream,
        windows.hot_securities_approx,
    ],
    "Alert reports": [
        alert_reports.alert_totals_report,
        alert_reports.daily_watchlist,
        alert_reports.no_quote_alert_storms,
        alert_reports.alert_latency_quantiles_approx,
        alert_reports.distinct_alerts_approx,
        alert_reports.alert_review_sample,
    ],
    "Tuning and models": [
        backtests.price_rule_backtest,
        backtests.volume_rule_backtest,
        verdicts.rule_precision_report,
        deviations.deviation_quantiles_approx,
        deviations.clipped_deviation_thresholds,
        volume.adaptive_volume_baseline,
        volume.execution_volume_forecast,
        abuse.abusive_execution_classifier,
        peer_groups.security_behaviour_clusters,
        market.market_sensitivity_model,
        market.unusual_activity_scores,
    ],
}

QUERIES = {query.__name__: query for queries in TOPICS.values() for query in queries}
