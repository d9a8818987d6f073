"""DuckDB reference queries for the diagnostic jobs: the expected results, or the values that approximate jobs estimate."""

from tastegrid.plans.shared_sql import TRAIN_SCORES, build_query, tower

CROSS_ENTROPY = "greatest(score, 0) - score * label + ln(1 + exp(-abs(score)))"

_SCORED_CTES = f"{TRAIN_SCORES}, scored as (from split_rows join scores using (user_id, business_id))"
_PERIODS = "unnest(['train', 'test']) t(split)"


def _auc_sql(group_key: str, source: str) -> str:
    """Build a CTE that computes AUC per ``group_key`` with the rank-sum formula, using average ranks for ties."""
    return f"""
aucs as (
    select {group_key}, count(*) filter (label = 1) as positives, count(*) filter (label = 0) as negatives,
        (sum(label * place) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) as auc
    from (
        select {group_key}, label, rank() over (partition by {group_key} order by round(score, 6))
            + (count(*) over (partition by {group_key}, round(score, 6)) - 1) / 2 as place
        from {source})
    group by {group_key})"""


def _ablated_embeddings_cte(name: str, source: str, key: str, side: str) -> str:
    inputs_cte = f"""
{name}_inputs as (
    select layer, {key}, list(
        if(split_part(feature, '_', 1) = layer, 0, (ln(1 + greatest(value, 0)) - mean) / scale) order by feature_no
    ) as vector
    from {source} join model_features using (feature), layers group by all)"""
    return inputs_cte + "," + tower(name, f"{name}_inputs", f"layer, {key}", side)


PERIOD_AUC = build_query(
    _SCORED_CTES,
    _auc_sql("split", "scored"),
    f"""
    select split, coalesce(positives, 0) as positives, coalesce(negatives, 0) as negatives, auc
    from {_PERIODS} left join aucs using (split)""",
)

MONTHLY_AUC = build_query(
    _SCORED_CTES,
    _auc_sql(
        "review_month",
        "(select *, strftime(review_date, '%Y-%m') as review_month from scored)",
    ),
    " from aucs",
)

PERIOD_CROSS_ENTROPY = build_query(
    _SCORED_CTES,
    f"""
    select split, count(score) as examples, count(*) filter (label = 1) as positives, avg({CROSS_ENTROPY}) as loss
    from {_PERIODS} left join scored using (split) group by split""",
)

EXPECTED_PAIRWISE_LOSS = build_query(
    _SCORED_CTES,
    """
    allowed as (
        select user_id, score as other from scores anti join (from train where label = 1) using (user_id, business_id)),
    expected as (
        select split, avg(-ln(1 / (1 + exp(other - score)) + 1e-8)) as loss
        from (select *, row_number() over () as row_no from scored where label = 1) join allowed using (user_id)
        group by split, row_no)""",
    " select split, count(*) as triples, avg(loss) as loss from expected group by split",
)

LAYER_ABLATION = build_query(
    _SCORED_CTES,
    " layers as (select split_part(feature, '_', 1) as layer from model_features union select 'none')",
    _ablated_embeddings_cte(
        "blind_users",
        "(from profiles semi join test using (user_id))",
        "user_id",
        "user",
    ),
    _ablated_embeddings_cte("blind_items", "cells", "business_id", "item"),
    """
    rescored as (
        select layer, label, scored.score as original, list_dot_product(u.vector, i.vector) as score
        from scored join blind_users u using (user_id) join blind_items i using (layer, business_id)
        where split = 'test')""",
    _auc_sql("layer", "rescored"),
    """
    select layer, auc, score_shift from layers left join aucs using (layer)
        left join (select layer, avg(abs(score - original)) as score_shift from rescored group by all) using (layer)""",
)

METRIC_SERIES = build_query(
    """
    batches as (
        select *, max(step) over (partition by run_id) + 1 as per_epoch
        from (select distinct * from batch_losses where phase = 'train'))""",
    """
    select run_id, 'loss/train_step' as tag, (epoch - 1)::bigint * per_epoch + step as step,
        if(isfinite(loss), loss, null) as value
    from batches where batches.step % 50 = 0
    union all
    select run_id, 'loss/train', epoch,
        if(bool_and(isfinite(loss)), sum(loss * batch_rows) / sum(batch_rows) filter (loss is not null), null)
    from batches group by run_id, epoch""",
)

STOPPING_POINTS = build_query(
    """
    epochs as (
        select run_id, epoch, sum(loss * batch_rows) / sum(batch_rows) as mean
        from (select distinct * from batch_losses) where phase = 'validation' and isfinite(loss) group by all),
    judged as (
        select *, not exists (
            from epochs earlier
            where earlier.run_id = epochs.run_id and earlier.epoch < epochs.epoch
                and round(earlier.mean, 9) <= round(epochs.mean, 9)) as improves
        from epochs),
    stops as (
        select run_id, coalesce(min(epoch) filter (stalled), max(epoch)) as stop_epoch, bool_or(stalled) as stalls
        from (
            select *, not bool_or(improves) over (partition by run_id order by epoch rows 2 preceding) as stalled
            from judged)
        group by run_id),
    results as (
        select run_id, stop_epoch, max(epoch) as best_epoch, arg_max(mean, epoch) as best_loss, stalls
        from stops join judged using (run_id) where improves and epoch <= stop_epoch group by all)""",
    """
    select run_id, stop_epoch, best_epoch, best_loss, coalesce(stalls, false) as converged
    from (select distinct run_id from batch_losses) left join results using (run_id)""",
)
