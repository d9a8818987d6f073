"""DuckDB reference queries for the data preparation jobs with exact results."""

from tastegrid.plans.shared_sql import (
    FEATURES,
    FITTED_VECTORS,
    SPLIT,
    VALID_INTERACTIONS,
    build_query,
)

_FITTED_CTES = (SPLIT, FEATURES, FITTED_VECTORS)
_SCALED_VALUE = "(ln(1 + greatest(value, 0)) - mean) / scale as value"

TEMPORAL_SPLIT = build_query(
    SPLIT,
    " select review_id, user_id, business_id, review_date, label, split from split_rows",
)

REVIEWS_WITH_FEATURES = build_query(
    VALID_INTERACTIONS,
    FEATURES,
    f"""
    select * from used join (
        pivot (select business_id, feature, value from cells semi join features using (feature))
        on feature in ({build_query(FEATURES, " select feature from features order by feature_no")})
        using first(value)) using (business_id)""",
)

TRAINING_ROWS = build_query(
    SPLIT, " select review_id, user_id, business_id, label from training_rows"
)

SPLIT_SUMMARY = build_query(
    SPLIT,
    FEATURES,
    """
    select (select cutoff from date_quantiles where share = 80) as cutoff,
        (select count(*) from train) as train_rows,
        (select count(*) from test) as test_rows,
        (select count(*) from train where label = 1) as train_positives,
        (select count(*) from test where label = 1) as test_positives,
        (select count(distinct user_id) from training_rows) as profile_users,
        (select count(*) from training_rows) as training_rows,
        (select count(distinct label)::int from training_rows) as label_classes,
        (select count(*)::int from features) as features,
        (select count(*) from item_features) as catalog_items""",
)

THRESHOLD_SWEEP = build_query(
    VALID_INTERACTIONS,
    """
    select threshold, count(*) filter (positive) as positives, count(user_id) - positives as negatives,
        count(distinct user_id) filter (positive) as users,
        count(distinct business_id) filter (positive) as liked_items,
        count(distinct user_id) - users as users_without_profile
    from (
        select *, centered_rating > threshold as positive
        from (values (-1), (0), (1), (2), (3)) t(threshold) left join used on true)
    group by threshold""",
)

INPUT_CHECKS = build_query(
    SPLIT,
    FEATURES,
    """
    select check_name, amount, amount > 0 or not needed as passed
    from (values
        ('review_rows', (select count(*) from reviews), false),
        ('null_id_rows', (select count(*) from reviews where user_id is null or business_id is null), false),
        ('unknown_item_rows', (select count(business_id) from reviews anti join item_features using (business_id)),
            false),
        ('bad_date_rows', (select count(*) - count(review_date) from interactions), false),
        ('missing_rating_rows', (select count(*) - count(rating) from interactions), false),
        ('feature_columns', (select count(*) from features), true),
        ('train_positives', (select count(*) from train where label = 1), true),
        ('training_rows', (select count(*) from training_rows), true)) t(check_name, amount, needed)""",
)

USER_ITEM_SETS = build_query(
    SPLIT,
    """
    select user_id, business_id, bool_or(split = 'train') as seen, bool_or(split = 'train' and label = 1) as liked,
        bool_or(split = 'test' and label = 1) as truth
    from split_rows group by user_id, business_id having seen or truth""",
)

USER_PROFILES = build_query(
    *_FITTED_CTES, " from train_profiles semi join features using (feature)"
)

SCALER = build_query(*_FITTED_CTES, " from scaler")

ITEM_VECTORS = build_query(
    *_FITTED_CTES,
    f" select business_id, feature, {_SCALED_VALUE} from cells join scaler using (feature)",
)

USER_VECTORS = build_query(
    *_FITTED_CTES,
    f" select user_id, feature, {_SCALED_VALUE} from train_profiles join scaler using (feature)",
)

TRAINING_MATRIX = build_query(
    *_FITTED_CTES,
    """
    select review_id, user_id, business_id, label, sqrt(list_dot_product(u.vector, u.vector)) as user_norm,
        sqrt(list_dot_product(i.vector, i.vector)) as item_norm, list_dot_product(u.vector, i.vector) as dot
    from training_rows join user_vectors u using (user_id) join item_vectors i using (business_id)""",
)

CATALOG_INDEX = """
    select business_id, row_number() over (order by business_id) - 1 as item_index
    from (select distinct business_id from item_features)"""
