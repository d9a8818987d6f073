"""DuckDB reference queries for the maintenance jobs. Each query recomputes its table in full."""

from tastegrid.plans.geography_sql import MATRIX_COLUMNS, surroundings_cte
from tastegrid.plans.serving_sql import DIMENSION_COLUMNS, RECOMMENDATIONS
from tastegrid.plans.shared_sql import (
    BUSINESS_LINES,
    FEATURE_CELLS,
    CURRENT_REVIEWS,
    FEATURE_LINES,
    INTERACTIONS,
    HAS_VALID_COORDINATES,
    IS_RESTAURANT,
    ITEM_EMBEDDINGS,
    all_scores_cte,
    embeddings_cte,
    number,
    rank,
    build_query,
    user_embeddings,
)

_MERGED_BUSINESSES = f"""{BUSINESS_LINES},
merged as (
    select business_id, latitude, longitude, categories from businesses anti join newest_businesses using (business_id)
    union all
    select * exclude line_id from newest_businesses)"""

MERGED_RESTAURANTS = build_query(
    _MERGED_BUSINESSES,
    f"""
    select business_id,
        case when a.business_id is null then 'inserted' when b.business_id is null then 'deleted'
            when a.latitude is distinct from b.latitude or a.longitude is distinct from b.longitude
                or a.categories != b.categories then 'updated'
            else 'unchanged' end as action,
        b.latitude, b.longitude, b.categories
    from (from businesses where {IS_RESTAURANT}) a
        full join (from merged where {IS_RESTAURANT}) b using (business_id)""",
)

MERGED_INTERACTIONS = build_query(
    CURRENT_REVIEWS,
    " dump as (select distinct * from interactions where user_id is not null and business_id is not null)",
    """
    select review_id, user_id, business_id, centered_rating, review_date, 'kept' as action
    from dump anti join newest_reviews using (review_id)
    union all
    select review_id, user_id, business_id, centered_rating, review_date,
        if(review_id in (select review_id from dump), 'replaced', 'inserted')
    from newest_reviews""",
)

_MERGED_CELLS = f"""{FEATURE_CELLS},{FEATURE_LINES},
    delivered as (
        from records where list_has_all(header, (select list(feature) from model_features))
        qualify line_id = max(line_id) over (partition by business_id)),
    merged_cells as (
        select business_id, 'kept' as action, feature, value from cells anti join delivered using (business_id)
        union all
        select business_id, if(business_id in (select business_id from item_features), 'replaced', 'inserted'),
            feature, coalesce({number("part")}, 0)
        from (select business_id, unnest(header) as feature, unnest(parts) as part from delivered))"""

MERGED_ITEM_EMBEDDINGS = build_query(
    _MERGED_CELLS,
    embeddings_cte("merged", "merged_cells", "business_id, action", "item"),
    f" select business_id, {DIMENSION_COLUMNS}, action from merged",
)

LIST_CHANGES = build_query(
    _MERGED_CELLS,
    INTERACTIONS,
    embeddings_cte("item_embeddings", "merged_cells", "business_id", "item"),
    """
    profiles as (
        select user_id, feature, avg(value) as value from interactions join merged_cells using (business_id)
        where label = 1 and user_id is not null group by all)""",
    embeddings_cte("user_embeddings", "profiles", "user_id", "user"),
    all_scores_cte(),
    f" later as (select user_id, {rank()}, business_id, score from scores qualify rank <= 10)",
    f"""
    select user_id, business_id, earlier.rank as old_rank, later.rank as new_rank,
        case when old_rank is null then 'entered' when new_rank is null then 'left'
            when old_rank = new_rank then 'kept' else 'moved' end as action,
        later.score
    from ({RECOMMENDATIONS}) earlier full join later using (user_id, business_id)""",
)

MERGED_FEATURE_MATRIX = build_query(
    _MERGED_BUSINESSES,
    surroundings_cte("merged"),
    f"""
    actions as (
        select business_id, case when earlier.latitude is null then 'inserted'
            when earlier.latitude = sites.latitude and earlier.longitude = sites.longitude then 'kept'
            else 'moved' end as action
        from sites left join (from businesses where {IS_RESTAURANT} and {HAS_VALID_COORDINATES}) earlier using (business_id))""",
    f"""
    select business_id, action, {MATRIX_COLUMNS} from by_layer join actions using (business_id)
    group by business_id, action""",
)

AFFECTED_USER_RECOMMENDATIONS = build_query(
    CURRENT_REVIEWS,
    FEATURE_CELLS,
    ITEM_EMBEDDINGS,
    """
    affected as (
        select user_id from newest_reviews
        union select user_id from reviews semi join newest_reviews using (review_id))""",
    user_embeddings(
        "from current_reviews semi join affected using (user_id) where rating > 2"
    ),
    all_scores_cte(),
    f" select user_id, {rank()}, business_id, score from scores qualify rank <= 10",
)
