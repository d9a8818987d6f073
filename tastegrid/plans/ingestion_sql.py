"""DuckDB reference queries for the ingestion jobs."""

from tastegrid.plans.shared_sql import (
    BUSINESS_LINES,
    FEATURE_CELLS,
    FEATURE_LINES,
    FEATURES,
    INTERACTIONS,
    IS_RESTAURANT,
    REVIEW_LINES,
    number,
    build_query,
)

FEED_RESTAURANTS = build_query(
    BUSINESS_LINES,
    f" select * exclude line_id from newest_businesses where {IS_RESTAURANT}",
)

FEED_INTERACTIONS = build_query(
    REVIEW_LINES, " select * exclude received_at from review_lines"
)

RESTAURANT_INTERACTIONS = build_query(
    INTERACTIONS,
    f"""
    select * exclude label from interactions
    where user_id is not null and business_id in (select business_id from businesses where {IS_RESTAURANT})""",
)

FEATURE_FILE_CELLS = build_query(
    FEATURE_LINES,
    f"""
    select line_id, column_name, business_id, nullif(part, '') as cell, {number("part")} as value
    from (select line_id, business_id, unnest(header) as column_name, unnest(parts) as part from records)
    where column_name != 'business_id'""",
)

FEATURE_ALIGNMENT = build_query(
    FEATURE_LINES,
    """
    select file_name, feature_no, feature, list_position(header, feature) as column_no,
        bool_and(list_contains(header, feature)) over (partition by file_name) as file_usable
    from headers, model_features""",
)

COLUMN_PROFILE = build_query(
    FEATURES,
    """
    select feature as column_name, numbers, share, is_feature, feature_no
    from census left join features using (feature)""",
)

FEATURE_DRIFT = build_query(
    FEATURE_CELLS,
    """
    select feature, count(*) - count(number) as non_numbers, count(*) filter (number < 0) as negatives,
        avg(z) as z_mean, if(min(z) = max(z), 0, stddev_pop(z)) as z_deviation, count(*) filter (abs(z) > 3) as outliers
    from (select *, (ln(1 + greatest(value, 0)) - mean) / scale as z from cells join model_features using (feature))
    group by feature""",
)
