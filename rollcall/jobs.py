"""Registry of the jobs that run on a data directory, keyed by name. Each job takes ``(spark, data_dir)``.

Jobs that write tables or checkpoints also take ``output_dir``. When rerun with the same directory, a streaming job
resumes and a batch job overwrites its table. The default is a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollcall.models import (
    outliers,
    recommendations,
    responses,
    topics,
    turnout,
    volume,
)
from rollcall.plans import (
    answers,
    changelog,
    groups,
    health,
    interests,
    maintenance,
    members,
    messages,
    networks,
    publishing,
    recovery,
    sketches,
    venues,
)
from rollcall.streaming import (
    attendance,
    audience,
    records,
    relay,
    stores,
    upserts,
    windows,
)
from rollcall.streaming.runtime import LiveView

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        relay.relay_feed_to_topic,
        stores.store_rsvp_details,
        stores.log_response_counts,
        stores.run_details_and_counts,
        stores.feed_to_both_stores,
        records.archive_raw_messages,
        records.subscribe_from_latest,
        records.stream_drop_repeats,
        records.stream_late_records,
        upserts.upsert_current_rsvps,
        upserts.upsert_event_catalog,
        upserts.upsert_total_counts,
        windows.stream_hourly_counts,
        windows.stream_trending_topics,
        windows.stream_group_bursts,
        attendance.stream_event_headcount,
        attendance.stream_quick_cancellations,
        audience.stream_member_sessions,
        audience.stream_new_group_members,
        audience.approx_members_by_place,
        messages.parse_messages,
        messages.validate_typed_rsvps,
        publishing.republish_details,
        publishing.publish_feed_backlog,
        publishing.salvage_glued_lines,
        health.feed_connection_report,
        health.topic_partition_report,
        health.redelivery_report,
        health.field_fill_report,
        health.schema_drift_report,
        changelog.response_counts,
        changelog.replay_count_changelog,
        changelog.count_state_growth,
        changelog.latest_logged_counts,
        changelog.changelog_increments,
        changelog.top_groups_per_country,
        changelog.response_map_cells,
        maintenance.compact_detail_store,
        maintenance.audit_details_against_counts,
        maintenance.detail_batch_gaps,
        recovery.audit_details_against_archive,
        recovery.consumer_lag_report,
        recovery.offset_coverage_report,
        recovery.reload_missing_batches,
        groups.group_response_summary,
        groups.responses_by_place,
        groups.count_key_conflicts,
        groups.group_identity_clusters,
        groups.group_description_history,
        answers.net_response_counts,
        answers.response_transitions,
        answers.lead_time_histogram,
        answers.hour_of_week_activity,
        members.member_profiles,
        members.member_weekly_retention,
        members.rolling_active_members,
        members.member_schedule_clashes,
        interests.topic_popularity,
        interests.topic_pair_lift,
        interests.approx_similar_groups,
        venues.venue_usage,
        venues.venue_distance_from_group,
        venues.nearest_venues,
        venues.merge_duplicate_venues,
        networks.group_audience_overlap,
        networks.group_communities,
        networks.member_group_components,
        networks.group_influence_rank,
        sketches.approx_weekly_topic_reach,
        sketches.approx_delay_quantiles,
        sketches.approx_heavy_events,
        responses.predict_response,
        turnout.predict_event_turnout,
        volume.forecast_hourly_volume,
        recommendations.recommend_groups,
        topics.cluster_groups_by_topics,
        topics.suggest_group_topics,
        outliers.flag_unusual_members,
    )
}

# Streaming views that require only a topic subscription.
LIVE_VIEWS: dict[str, type[LiveView]] = {
    "raw_archive": records.RawArchive,
    "first_deliveries": records.FirstDeliveries,
    "freshness_routes": records.FreshnessRoutes,
    "current_rsvps": upserts.CurrentRsvps,
    "event_catalog": upserts.EventCatalog,
    "total_counts": upserts.TotalCounts,
    "hourly_counts": windows.HourlyCounts,
    "trending_topics": windows.TrendingTopics,
    "group_bursts": windows.GroupBursts,
    "event_headcount": attendance.EventHeadcount,
    "quick_cancellations": attendance.QuickCancellations,
    "member_sessions": audience.MemberSessions,
    "members_by_place": audience.MembersByPlace,
}
