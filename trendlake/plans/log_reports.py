"""Report jobs over the message log.

Each job takes a session and the folder holding the landed tables and
returns the report as a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import analytics, catalog, log_maintenance, observations, parse, regions, reports, sketches, titles
from trendlake.sources.log import log_scan as scan_log
from trendlake.tables import CATEGORY_PAGES, CHART_PAGES, DETAIL_PAGES, LOG, read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_counts(_log(spark, tables_dir))


def video_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.video_flatten(_log(spark, tables_dir))


def payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.payload_parse(read_table(spark, tables_dir, LOG))


def payload_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.payload_encode(_log(spark, tables_dir))


def schema_drift_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.schema_drift_fields(_log(spark, tables_dir))


def log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_log(_log(spark, tables_dir))


def category_counts_by_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_counts_by_poll(_log(spark, tables_dir))


def category_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_avg(reports.category_counts_by_poll(_log(spark, tables_dir)))


def distinct_videos_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_videos_per_category(_log(spark, tables_dir))


def category_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_share_by_region(_log(spark, tables_dir))


def engagement_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.engagement_by_category(_log(spark, tables_dir))


def duration_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_buckets(_log(spark, tables_dir))


def publish_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.publish_hour_profile(_log(spark, tables_dir))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.language_mix(_log(spark, tables_dir))


def live_broadcast_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.live_broadcast_share(_log(spark, tables_dir))


def top_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_channels(_log(spark, tables_dir))


def channel_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_concentration(_log(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_messages(_log(spark, tables_dir))


def hourly_category_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_category_series(_log(spark, tables_dir))


def sliding_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sliding_category_counts(_log(spark, tables_dir))


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tag_counts(_log(spark, tables_dir))


def tag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tag_pairs(_log(spark, tables_dir))


def description_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.description_hashtags(_log(spark, tables_dir))


def category_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_count_anomalies(_log(spark, tables_dir))


def video_trending_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.video_trending_spans(_log(spark, tables_dir))


def trending_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.trending_streaks(_log(spark, tables_dir))


def rank_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rank_movements(_log(spark, tables_dir))


def chart_entries_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.chart_entries_exits(_log(spark, tables_dir))


def peak_rank_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.peak_rank_per_video(_log(spark, tables_dir))


def time_to_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.time_to_trend(_log(spark, tables_dir))


def view_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.view_growth(_log(spark, tables_dir))


def cross_region_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cross_region_videos(_log(spark, tables_dir))


def region_chart_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.region_chart_similarity(_log(spark, tables_dir))


def current_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    titles = catalog.category_dimension(read_table(spark, tables_dir, CATEGORY_PAGES))
    return regions.current_charts(_log(spark, tables_dir), titles)


def region_trend_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_trend_spread(_log(spark, tables_dir))


def chart_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.chart_survival(_log(spark, tables_dir))


def video_stats_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    charts, details = (read_table(spark, tables_dir, t) for t in (CHART_PAGES, DETAIL_PAGES))
    return observations.video_stats_timeline(_log(spark, tables_dir), charts, details)


def chart_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.chart_page(_log(spark, tables_dir))


def video_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    requested = read_table(spark, tables_dir, DETAIL_PAGES).select("video_id")
    return catalog.video_lookup(_log(spark, tables_dir), requested)


def log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlake.operators import log_maintenance

    return log_maintenance.log_dedup(_log(spark, tables_dir))


def log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlake.operators import log_maintenance

    return log_maintenance.log_compaction(_log(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlake.operators import log_maintenance

    return log_maintenance.offset_gaps(_log(spark, tables_dir))


def approx_distinct_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_videos(_log(spark, tables_dir))


def approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_view_quantiles(_log(spark, tables_dir))


def heavy_hitter_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitter_channels(_log(spark, tables_dir))



def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlake.operators import similarity

    return similarity.near_duplicate_titles(_log(spark, tables_dir))


def channel_cotrend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlake.operators import graph

    return graph.channel_cotrend_components(_log(spark, tables_dir))


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlake.operators import models

    return models.category_classifier(_log(spark, tables_dir))


def trending_lifetime_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlake.operators import models

    return models.trending_lifetime_model(_log(spark, tables_dir))


def view_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlake.operators import models

    return models.view_forecast(_log(spark, tables_dir))


def keyless_chart_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_maintenance.keyless_chart_recovery(_log(spark, tables_dir))


def trending_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.trending_terms(_log(spark, tables_dir))


def title_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.title_change_effect(read_table(spark, tables_dir, DETAIL_PAGES))
