"""DuckDB reference queries for the exact evaluation jobs."""

from tastegrid.plans.shared_sql import (
    FEATURE_CELLS,
    FITTED_VECTORS,
    INTERACTIONS,
    ITEM_EMBEDDINGS,
    LIST_ENTRIES,
    SERVING_SCORES,
    SPLIT,
    TRAIN_SCORES,
    all_scores_cte,
    rank,
    build_query,
    user_embeddings,
)


def _target_ranks_cte(
    keys: str = "user_id",
    scores: str = "scores",
    train: str = "train",
    test: str = "test",
) -> str:
    return f"""
target_ranks as (
    from (
        select *, {rank(keys)}, count(*) over (partition by {keys}) as candidates
        from {scores} anti join {train} using ({keys}, business_id))
    semi join (from {test} where label = 1) using ({keys}, business_id))"""


def _metrics_cte(keys: str = "user_id", ks: str = "[10]") -> str:
    """Build a CTE of metrics at each of ``ks`` from ``target_ranks`` (one row per relevant item, with a nullable rank)."""
    return f"""
metrics as (
    select *, hits / least(relevant, k) as recall_capped, hits / relevant as recall_full, hits / k as precision_at_k,
        (hits > 0)::int as hit_rate,
        coalesce(gain / list_sum([1 / log2(r + 2) for r in range(hits)]), 0) as ndcg,
        coalesce(gain / list_sum([1 / log2(r + 2) for r in range(least(relevant, k))]), 0) as ndcg_full
    from (
        select {keys}, k, count(*) as relevant, (count(*) filter (rank <= k))::int as hits,
            coalesce(string_agg(rank, ',' order by rank) filter (rank <= k), '') as hit_ranks,
            sum(1 / log2(rank + 1)) filter (rank <= k) as gain
        from target_ranks, unnest({ks}) t(k) group by all))"""


_EVALUATION_CTES = (TRAIN_SCORES, _target_ranks_cte(), _metrics_cte())
_MEAN_METRICS = (
    "count(user_id) as users, avg(recall_capped) as recall, avg(ndcg) as ndcg"
)
_K_VALUES = "[1, 5, 10, 20, 50, 100]"
_METHODS = "unnest(['saved_model', 'content', 'popularity']) t(method)"

RANKING_QUALITY = build_query(
    *_EVALUATION_CTES,
    f" select (select cutoff from date_quantiles where share = 80) as cutoff, {_MEAN_METRICS} from metrics",
)

USER_METRICS = build_query(
    *_EVALUATION_CTES, " select * exclude (k, gain) from metrics"
)

RELEVANT_ITEM_RANKS = build_query(
    *_EVALUATION_CTES,
    " select user_id, business_id, rank::bigint as rank, candidates, score from target_ranks",
)

METRICS_BY_K = build_query(
    TRAIN_SCORES,
    _target_ranks_cte(),
    _metrics_cte(ks=_K_VALUES),
    f"""
    select k, count(user_id) as users, avg(recall_capped) as recall_capped, avg(recall_full) as recall_full,
        avg(precision_at_k) as precision_at_k, avg(hit_rate) as hit_rate, avg(ndcg) as ndcg
    from unnest({_K_VALUES}) t(k) left join metrics using (k) group by k""",
)

METRICS_BY_SEGMENT = build_query(
    *_EVALUATION_CTES,
    """
    visits as (
        select user_id, coalesce(nullif(city, ''), 'unknown') as town, count(*) as n
        from train left join businesses using (business_id) where label = 1 group by all),
    segments as (
        select user_id, 'city' as dimension, first(town order by n desc, town) as segment from visits group by user_id
        union all
        select user_id, 'history',
            case when sum(n) >= 20 then '20+' when sum(n) >= 5 then '5-19' when sum(n) >= 2 then '2-4' else '1' end
        from visits group by user_id)""",
    f" select dimension, segment, {_MEAN_METRICS} from metrics join segments using (user_id) group by all",
)

BASELINE_COMPARISON = build_query(
    TRAIN_SCORES,
    FITTED_VECTORS,
    all_scores_cte("content_scores", "user_vectors", "item_vectors"),
    f"""
    method_scores as (
        select 'saved_model' as method, * from scores
        union all
        select 'content', * from content_scores
        union all
        select 'popularity', user_id, business_id, coalesce(likes, 0)
        from scores left join (select business_id, sum(label) as likes from train group by all) using (business_id)),
    method_train as (from train, {_METHODS}),
    method_test as (from test, {_METHODS})""",
    _target_ranks_cte(
        "method, user_id", "method_scores", "method_train", "method_test"
    ),
    _metrics_cte("method, user_id"),
    f" select method, {_MEAN_METRICS} from {_METHODS} left join metrics using (method) group by method",
)

ROLLING_BACKTEST = build_query(
    SPLIT,
    FEATURE_CELLS,
    ITEM_EMBEDDINGS,
    """
    folds as (
        select a.share as train_percent, a.cutoff, b.cutoff as finish
        from date_quantiles a join date_quantiles b on b.share = a.share + 10 where a.share in (60, 70, 80, 90)),
    fold_train as (from dated join folds on review_date <= cutoff),
    fold_test as (from dated join folds on review_date > cutoff and review_date <= finish)""",
    user_embeddings("from fold_train where label = 1", "train_percent, user_id"),
    all_scores_cte(),
    _target_ranks_cte("train_percent, user_id", "scores", "fold_train", "fold_test"),
    _metrics_cte("train_percent, user_id"),
    f" select train_percent, cutoff, {_MEAN_METRICS} from folds left join metrics using (train_percent) group by all",
)

EVALUATION_TARGETS = build_query(
    SPLIT,
    """
    select distinct user_id, business_id,
        case when user_id not in (select user_id from training_rows) then 'cold_user'
            when exists (from train where user_id = test.user_id and business_id = test.business_id) then 'already_seen'
            else 'relevant' end as status,
        business_id not in (select business_id from train) as cold_item
    from test where label = 1""",
)

CATALOG_EXPOSURE = build_query(
    SERVING_SCORES,
    f" shown as (select business_id, {rank()} from scores qualify rank <= 10)",
    """
    select business_id, count(rank) as lists, count(*) filter (rank = 1) as first_places, avg(rank) as mean_rank,
        coalesce(min(likes), 0) as positives
    from item_features left join shown using (business_id)
        left join (select business_id, count(*) as likes from used where label = 1 group by all) using (business_id)
    group by business_id""",
)

SERVED_LIST_QUALITY = build_query(
    INTERACTIONS,
    LIST_ENTRIES,
    """
    target_ranks as (
        select list_id, business_id, rank
        from (
            select distinct list_id, business_id from lists join interactions using (user_id)
            where label = 1 and business_id is not null
                and review_date > served_at and review_date <= served_at + interval 30 day)
        left join entries using (list_id, business_id))""",
    _metrics_cte("list_id"),
    """
    select ranker, count(*) as lists, count(relevant) as evaluated, avg(recall_capped) as recall,
        avg(precision_at_k) as precision_at_k, avg(hit_rate) as hit_rate, avg(ndcg) as ndcg
    from lists left join metrics using (list_id) group by ranker""",
)
