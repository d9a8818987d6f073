"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from tastegrid.plans.diagnostics_sql import CROSS_ENTROPY
from tastegrid.plans.geography_sql import surroundings_cte
from tastegrid.plans.shared_sql import (
    BUSINESS_LINES,
    FEATURE_CELLS,
    CURRENT_REVIEWS,
    FEATURES,
    INTERACTIONS,
    ITEM_EMBEDDINGS,
    LIST_ENTRIES,
    REVIEW_LINES,
    SERVING_SCORES,
    VALID_INTERACTIONS,
    all_scores_cte,
    profiles_cte,
    rank,
    build_query,
    user_embeddings,
)

LATEST_REVIEWS = build_query(
    REVIEW_LINES,
    " select review_id, line_id, user_id, business_id, centered_rating, review_date, deliveries from newest_reviews",
)

CURRENT_PROFILES = build_query(
    CURRENT_REVIEWS,
    FEATURES,
    profiles_cte(
        "profiles", "from current_reviews where rating > 2 and user_id is not null"
    ),
    " from profiles semi join features using (feature)",
)

STREAMED_SURROUNDINGS = build_query(
    BUSINESS_LINES,
    surroundings_cte("business_lines", "line_id, business_id"),
    " select line_id, layer, radius_m, business_id, feature_count, extent from by_layer",
)

REQUEST_RESPONSES = build_query(
    VALID_INTERACTIONS,
    FEATURE_CELLS,
    ITEM_EMBEDDINGS,
    LIST_ENTRIES,
    " history as (from lists join used using (user_id) where review_date < served_at)",
    user_embeddings("from history where label = 1", "list_id, user_id"),
    all_scores_cte(),
    f"""
    select list_id, {rank("list_id")}, user_id, business_id, score
    from scores anti join history using (list_id, business_id) qualify rank <= 10""",
)

DAILY_METRICS = build_query(
    SERVING_SCORES,
    REVIEW_LINES,
    f"""
    select received_at::date as received_day, count(*) as lines, count(score) as scored,
        count(score) filter (label = 1) as positives, avg(1 / (1 + exp(-score))) as mean_probability,
        avg({CROSS_ENTROPY}) as loss
    from (select *, coalesce(rating > 2, false)::int as label from review_lines)
        left join scores using (user_id, business_id)
    group by all""",
)

LIST_HITS = build_query(
    INTERACTIONS,
    LIST_ENTRIES,
    """
    select list_id, rank, user_id, business_id, min(review_date) as first_liked_at, count(distinct review_id) as matches
    from entries join interactions using (user_id, business_id)
    where rank <= 10 and label = 1 and review_date > served_at and review_date <= served_at + interval 30 day
    group by all""",
)

EPOCH_LOSSES = """
    select run_id, epoch, phase, count(*) as batches, sum(batch_rows)::bigint as examples,
        sum(loss * batch_rows) filter (isfinite(loss)) / sum(batch_rows) filter (isfinite(loss)) as loss,
        count(*) filter (not isfinite(loss)) > 0 as diverged
    from (select distinct * from batch_losses) group by run_id, epoch, phase"""
