"""Compare each job that can be expressed in SQL with its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lodgelens.plans import (
    areas,
    areas_sql,
    availability,
    availability_sql,
    cleaning,
    cleaning_sql,
    demand,
    demand_sql,
    features,
    features_sql,
    hosts,
    hosts_sql,
    hypotheses,
    hypotheses_sql,
    ingest,
    ingest_sql,
    price_regression,
    price_regression_sql,
    prices,
    prices_sql,
    quality,
    quality_sql,
    star_schema,
    star_schema_sql,
)
from lodgelens.session import clone_session
from lodgelens.streaming import monitors, monitors_sql
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_tables,
    query_duckdb,
    without_cross_joins_or_python,
)

REFERENCE_SQL_BY_JOB = {
    ingest.load_boundaries_geojson: ingest_sql.BOUNDARIES,
    quality.profile_columns: quality_sql.COLUMN_PROFILES,
    quality.profile_sample_values: quality_sql.SAMPLE_VALUES,
    quality.duplicate_row_counts: quality_sql.DUPLICATE_ROW_COUNTS,
    quality.repeated_calendar_nights: quality_sql.REPEATED_CALENDAR_NIGHTS,
    quality.validate_listings: quality_sql.LISTING_VIOLATIONS,
    quality.orphan_references: quality_sql.ORPHAN_COUNTS,
    quality.unmatched_listings: quality_sql.UNMATCHED_LISTINGS,
    quality.host_coordinate_collisions: quality_sql.HOST_COORDINATE_COLLISIONS,
    quality.host_attribute_conflicts: quality_sql.HOST_ATTRIBUTE_CONFLICTS,
    quality.calendar_missing_by_availability: quality_sql.CALENDAR_MISSING_BY_AVAILABILITY,
    quality.calendar_price_coverage: quality_sql.CALENDAR_PRICE_COVERAGE,
    quality.neighbourhood_key_match: quality_sql.NEIGHBOURHOOD_KEY_MATCH,
    cleaning.clean_listings: cleaning_sql.CLEAN_LISTINGS,
    cleaning.cleaning_audit: cleaning_sql.CLEANING_AUDIT,
    cleaning.property_type_buckets: cleaning_sql.PROPERTY_TYPE_BUCKETS,
    star_schema.dim_neighbourhood: star_schema_sql.DIM_NEIGHBOURHOOD,
    star_schema.dim_host: star_schema_sql.DIM_HOST,
    star_schema.dim_date: star_schema_sql.DIM_DATE,
    star_schema.fact_listing: star_schema_sql.FACT_LISTING,
    star_schema.build_star_schema: star_schema_sql.STAR_SCHEMA_SIZES,
    prices.price_by_room_type: prices_sql.PRICE_BY_ROOM_TYPE,
    prices.price_box_summary: prices_sql.PRICE_BOX_SUMMARY,
    prices.price_outlier_listings: prices_sql.PRICE_OUTLIER_LISTINGS,
    prices.price_skew_summary: prices_sql.PRICE_SKEW_SUMMARY,
    prices.price_midranks: prices_sql.PRICE_MIDRANKS,
    prices.distribution_histograms: prices_sql.DISTRIBUTION_HISTOGRAMS,
    prices.reviews_price_density: prices_sql.REVIEWS_PRICE_DENSITY,
    hosts.host_portfolio_curve: hosts_sql.HOST_PORTFOLIO_CURVE,
    hosts.host_concentration: hosts_sql.HOST_CONCENTRATION,
    hosts.top_hosts: hosts_sql.TOP_HOSTS,
    hosts.host_segments: hosts_sql.HOST_SEGMENTS,
    hosts.host_verification_methods: hosts_sql.HOST_VERIFICATION_METHODS,
    hosts.rating_threshold_shares: hosts_sql.RATING_THRESHOLD_SHARES,
    hosts.review_score_spread: hosts_sql.REVIEW_SCORE_SPREAD,
    hosts.rating_by_superhost: hosts_sql.RATING_BY_SUPERHOST,
    areas.neighbourhood_median_prices: areas_sql.NEIGHBOURHOOD_MEDIAN_PRICES,
    areas.top_neighbourhoods_by_price: areas_sql.TOP_NEIGHBOURHOODS_BY_PRICE,
    areas.neighbourhood_price_map: areas_sql.NEIGHBOURHOOD_PRICE_MAP,
    areas.neighbourhood_capacity_vs_overall: areas_sql.NEIGHBOURHOOD_CAPACITY_VS_OVERALL,
    areas.neighbourhood_revenue: areas_sql.NEIGHBOURHOOD_REVENUE,
    areas.parking_by_neighbourhood: areas_sql.PARKING_BY_NEIGHBOURHOOD,
    areas.parking_extreme_neighbourhoods: areas_sql.PARKING_EXTREME_NEIGHBOURHOODS,
    areas.parking_vs_area_price: areas_sql.PARKING_VS_AREA_PRICE,
    availability.daily_availability: availability_sql.DAILY_AVAILABILITY,
    availability.weekday_availability: availability_sql.WEEKDAY_AVAILABILITY,
    availability.seasonal_availability: availability_sql.SEASONAL_AVAILABILITY,
    availability.weekly_weekend_gap: availability_sql.WEEKLY_WEEKEND_GAP,
    availability.neighbourhood_availability_trend: (
        availability_sql.NEIGHBOURHOOD_AVAILABILITY_TREND
    ),
    demand.monthly_review_demand: demand_sql.MONTHLY_REVIEW_DEMAND,
    demand.listing_demand_summary: demand_sql.LISTING_DEMAND_SUMMARY,
    hypotheses.weekend_contingency: hypotheses_sql.WEEKEND_CONTINGENCY,
    price_regression.spearman_matrix: price_regression_sql.SPEARMAN_MATRIX,
    price_regression.regression_sample_funnel: price_regression_sql.REGRESSION_SAMPLE_FUNNEL,
    price_regression.regression_design_matrix: price_regression_sql.REGRESSION_DESIGN_MATRIX,
    features.amenity_features: features_sql.AMENITY_FEATURES,
    features.amenity_prevalence: features_sql.AMENITY_PREVALENCE,
    features.price_feature_matrix: features_sql.PRICE_FEATURE_MATRIX,
    monitors.stream_daily_availability: monitors_sql.DAILY_AVAILABILITY,
    monitors.stream_listing_validation: monitors_sql.CHECKED_LISTINGS,
    monitors.stream_review_activity: monitors_sql.REVIEW_ACTIVITY,
}


@pytest.fixture(scope="module", params=["sample_market", "odd_market", "empty_market"])
def runs(request, spark):
    """Run the selected jobs concurrently, yielding the market and a future for each job.

    Fails if any query they execute, including intermediate ones, uses a cross join or Python code.
    """
    market = request.getfixturevalue(request.param)
    session = clone_session(
        spark, LARGE_DATA_CONF if request.param == "odd_market" else {}
    )

    def run_job(job):
        return job(session, market).toArrow()

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_jobs = dict.fromkeys(item.callspec.params["job"] for item in module_tests)
    with without_cross_joins_or_python(spark), ThreadPoolExecutor(6) as pool:
        yield market, {job: pool.submit(run_job, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_without_cross_joins_or_python(runs, job):
    market, futures = runs
    assert_same_tables(
        futures[job].result(), query_duckdb(market, REFERENCE_SQL_BY_JOB[job])
    )
