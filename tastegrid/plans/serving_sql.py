"""DuckDB reference queries for the serving jobs with exact results."""

from tastegrid.plans.shared_sql import (
    FEATURES,
    FITTED_VECTORS,
    HAS_VALID_COORDINATES,
    LIST_ENTRIES,
    SERVING_SCORES,
    SPLIT,
    TRAIN_SCORES,
    all_scores_cte,
    rank,
    build_query,
)

DIMENSION_COLUMNS = (
    "(generate_subscripts(vector, 1) - 1)::int as dim, unnest(vector) as value"
)

ITEM_EMBEDDINGS = build_query(
    SERVING_SCORES, f" select business_id, {DIMENSION_COLUMNS} from item_embeddings"
)

USER_EMBEDDINGS = build_query(
    SERVING_SCORES, f" select user_id, {DIMENSION_COLUMNS} from user_embeddings"
)

ALL_SCORES = build_query(
    SERVING_SCORES, f" select user_id, {rank()}, business_id, score from scores"
)

RECOMMENDATIONS = f"{ALL_SCORES} qualify rank <= 10"

REQUESTED_USER_RECOMMENDATIONS = f"""
    select user_id, coalesce(rank, 0) as rank, business_id, score, if(rank is null, 'no_profile', 'served') as status
    from (select distinct user_id from served_lists where user_id is not null)
        left join ({RECOMMENDATIONS}) using (user_id)"""

FIRST_USER_RECOMMENDATIONS = f"{ALL_SCORES} where user_id = (select min(user_id) from profiles) qualify rank <= 10"

UNSEEN_RECOMMENDATIONS = (
    f"{ALL_SCORES} anti join used using (user_id, business_id) qualify rank <= 10"
)

NEARBY_RECOMMENDATIONS = build_query(
    SERVING_SCORES,
    f"""
    places as (select business_id, latitude, longitude from businesses where {HAS_VALID_COORDINATES}),
    anchors as (
        select user_id, business_id as anchor_id, latitude as anchor_lat, longitude as anchor_lon
        from used join places using (business_id) where label = 1 and review_date is not null
        qualify row_number() over (partition by user_id order by review_date desc, business_id) = 1),
    candidates as (
        select *, 6371008.8 * sqrt((cos(radians(anchor_lat)) * radians(longitude - anchor_lon)) ** 2
            + radians(latitude - anchor_lat) ** 2) as distance_m
        from scores join anchors using (user_id) join places using (business_id)
            anti join used using (user_id, business_id))""",
    f"""
    select user_id, {rank()}, business_id, anchor_id, distance_m, score from candidates
    where distance_m <= 500 qualify rank <= 10""",
)

CONTENT_RECOMMENDATIONS = build_query(
    SPLIT,
    FEATURES,
    FITTED_VECTORS,
    all_scores_cte("scores", "user_vectors", "item_vectors"),
    f"""
    select user_id, {rank()}, business_id, score from scores anti join train using (user_id, business_id)
    qualify rank <= 10""",
)

PAIR_SCORES = build_query(
    TRAIN_SCORES,
    """
    select user_id, business_id, score, 1 / (1 + exp(-score)) as probability
    from scores semi join dated using (user_id, business_id)""",
)

RERANKED_LISTS = build_query(
    SERVING_SCORES,
    LIST_ENTRIES,
    f"""
    select list_id, {rank("list_id")}, business_id, original_rank, score
    from (select * exclude rank from entries) join scores using (user_id, business_id) qualify rank <= 10""",
)

CLEANED_LISTS = build_query(
    LIST_ENTRIES,
    " select list_id, rank, business_id, original_rank from entries where rank <= 10",
)

SIMILAR_RESTAURANTS = build_query(
    SERVING_SCORES,
    f"""
    select business_id, {rank("business_id", "similar_id")}, similar_id, score
    from (
        select a.business_id, b.business_id as similar_id, list_dot_product(a.vector, b.vector) as score
        from item_embeddings a join item_embeddings b on a.business_id != b.business_id)
    qualify rank <= 10""",
)

NEW_RESTAURANT_AUDIENCES = build_query(
    SERVING_SCORES,
    f"""
    select business_id, {rank("business_id", "user_id")}, user_id, score from scores anti join used using (business_id)
    qualify rank <= 10""",
)

VECTOR_MATCHES = build_query(
    """
    usable as materialized (
        select vec_id, embedding::double[] as vector from embeddings
        where len(embedding) = 64 and len([1 for x in embedding if isfinite(x)]) = 64)""",
    f"""
    select query_id, {rank("query_id", "match_id")}, match_id, score
    from (
        select a.vec_id as query_id, b.vec_id as match_id, list_dot_product(a.vector, b.vector) as score
        from usable a join usable b on a.vec_id != b.vec_id)
    qualify rank <= 10""",
)
