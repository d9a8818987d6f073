"""Batch inference jobs that compute embeddings, scores and recommendations from a saved model.

Unless noted otherwise, user profiles are built from all reviews of catalogue items, regardless of date. Results are
ranked from 1 by descending score rounded to six decimals, with ties broken by ascending id. Lists are never padded.

Jobs embed the current catalogue. Only ``recommend_all_users``, ``recommend_for_users`` and ``recommend_one_user`` read
precomputed embeddings from an artifact folder, and they still embed any catalogue item missing from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, lit, size

from tastegrid.errors import InputError, require_columns
from tastegrid.functions.parsing import is_finite
from tastegrid.functions.scores import sigmoid
from tastegrid.kernels.arrays import to_matrix
from tastegrid.operators.businesses import located
from tastegrid.operators.cell_index import SearchSettings, approximate_top_k
from tastegrid.operators.clustering import assign_clusters, k_means
from tastegrid.operators.embedding import embed, embed_sized
from tastegrid.operators.nearby import get_last_liked_locations, top_k_nearby
from tastegrid.operators.recommender import build_seen_exclusions
from tastegrid.operators.reshape import explode_dimensions
from tastegrid.operators.retrieval import (
    keep_top_k,
    top_k,
    top_k_excluding_self,
    top_k_for_vector,
)
from tastegrid.operators.served import explode_distinct_entries, explode_top_k_entries
from tastegrid.operators.skew import salted_join
from tastegrid.plans.inputs import InputTables, resolve_output_folder
from tastegrid.session import run_concurrently
from tastegrid.settings import SEED, K
from tastegrid.sources.dataset import Tables
from tastegrid.sources.tables import (
    local_table,
    read_table,
    repartition_if_small,
    write_table,
)
from tastegrid.sources.workspace import materialize, materialize_and_measure

WALKING_DISTANCE_M = 500.0


def export_item_embeddings(
    spark: SparkSession,
    data: Tables,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Embed the full catalogue and export the embeddings and model to an artifact folder for serving.

    Returns the stored embeddings with one ``value`` per ``business_id`` and ``dim``. Raises if the catalogue is missing
    a model feature.
    """
    recommender = InputTables(spark, data).unchecked_recommender(model_dir)
    return explode_dimensions(
        recommender.export(
            resolve_output_folder(spark, output_dir, "model")
        ).saved_embeddings
    )


def embed_users(
    spark: SparkSession,
    data: Tables,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Embed every user's current profile. Writes ``user_embeddings``.

    Returns the stored embeddings with one ``value`` per ``user_id`` and ``dim``.
    """
    inputs = InputTables(spark, data)
    embeddings = inputs.recommender(model_dir).user_embeddings(inputs.positives)
    return explode_dimensions(
        write_table(
            embeddings,
            resolve_output_folder(spark, output_dir, "users"),
            "user_embeddings",
        )
    )


def recommend_all_users(
    spark: SparkSession,
    data: Tables,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    k: int = K,
) -> DataFrame:
    """Recommend the top ``k`` restaurants for every user with a profile, including ones they have reviewed.

    Writes ``recommendations``. Returns ``user_id``, ``rank``, ``business_id`` and ``score``. Raises if the catalogue
    is missing a model feature.
    """
    inputs = InputTables(spark, data)
    recs = inputs.recommender(model_dir, stored_embeddings=True).recommend(
        inputs.positives, k
    )
    return write_table(
        recs,
        resolve_output_folder(spark, output_dir, "recommendations"),
        "recommendations",
    )


def recommend_for_users(
    spark: SparkSession,
    data: Tables,
    *,
    users: str = "served_lists",
    model_dir: str | None = None,
    k: int = K,
) -> DataFrame:
    """Recommend restaurants for each ``user_id`` in the table named by ``users``, flagging users without a profile.

    Each user gets their ``recommend_all_users`` rows with ``status`` 'served', or one 'no_profile' row with rank 0 and
    a null ``business_id``. Null and duplicate ids are dropped. Profiles are built only for the requested users.
    """
    inputs = InputTables(spark, data)
    require_columns(requests := inputs.table(users), ["user_id"], users)
    user_ids, recommender = run_concurrently(
        spark,
        lambda: materialize_and_measure(
            requests.selectExpr("string(user_id) as user_id").dropna().distinct()
        ),
        lambda: inputs.recommender(model_dir, stored_embeddings=True),
    )
    user_positives = salted_join(inputs.positives, user_ids, ["user_id"], "left_semi")
    recs = recommender.recommend(
        user_positives,
        k,
        only=None if recommender.model.has_user_tower else user_ids.frame,
    )
    status = "if(rank is null, 'no_profile', 'served') as status"
    results = user_ids.frame.join(recs, "user_id", "left")
    return results.selectExpr(
        "user_id", "coalesce(rank, 0) as rank", "business_id", "score", status
    )


def recommend_one_user(
    spark: SparkSession,
    data: Tables,
    *,
    user_id: str | None = None,
    model_dir: str | None = None,
    k: int = K,
) -> DataFrame:
    """Recommend restaurants for one user, defaulting to the lowest ``user_id`` with a profile.

    Only that user's profile is built. Raises if the user has no profile.
    """
    inputs = InputTables(spark, data)
    recommender = inputs.recommender(model_dir, stored_embeddings=True)
    if user_id is None:
        user_id = inputs.labelled.filter("label = 1").agg(F.min("user_id")).first()[0]
    profile = recommender.inputs.users(
        inputs.positives.filter(col("user_id") == user_id)
    ).toArrow()
    if not len(profile):
        raise InputError(
            f"the user {user_id!r} has no positive review of a catalogue item, and so no profile"
        )
    (embedding,) = recommender.model.user_tower.embed(to_matrix(profile["vector"]))
    top_items = top_k_for_vector(embedding, recommender.item_embeddings.frame, k)
    return top_items.select(lit(user_id).alias("user_id"), "*")


def recommend_unseen(
    spark: SparkSession, data: Tables, *, model_dir: str | None = None, k: int = K
) -> DataFrame:
    """Recommend the top ``k`` restaurants that each user has never reviewed.

    Reviewed restaurants are excluded before top-k selection, regardless of rating. The output schema matches
    ``recommend_all_users``.
    """
    recommender, history = InputTables(spark, data).in_service(model_dir)
    return recommender.recommend(history, k, unseen=True)


def recommend_nearby(
    spark: SparkSession,
    data: Tables,
    *,
    model_dir: str | None = None,
    k: int = K,
    reach_m: float = WALKING_DISTANCE_M,
) -> DataFrame:
    """Recommend the top ``k`` unseen restaurants within ``reach_m`` metres of each user's most recently liked one.

    Each row includes that restaurant's ``anchor_id`` and the ``distance_m`` from it. Users need a dated positive review
    of a restaurant with valid coordinates.
    """
    inputs = InputTables(spark, data)
    catalog_items = located(inputs.table("businesses")).join(
        inputs.items, "business_id", "left_semi"
    )
    locations = materialize_and_measure(
        catalog_items.select("business_id", "latitude", "longitude")
    )
    recommender, history = inputs.in_service(model_dir)
    user_anchors = get_last_liked_locations(inputs.likes, locations).join(
        recommender.inputs.users(history), "user_id"
    )
    items = recommender.item_embeddings.frame.join(locations.lookup, "business_id")
    recs = top_k_nearby(
        embed(user_anchors, recommender.model.user_tower),
        items,
        reach_m,
        k,
        build_seen_exclusions(history),
    )
    return recs.select(
        "user_id", "rank", "business_id", "anchor_id", "distance_m", "score"
    )


def approx_top_k(
    spark: SparkSession,
    data: Tables,
    *,
    model_dir: str | None = None,
    k: int = K,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Retrieve the approximate top ``k`` restaurants for every user by scoring only a subset of the catalogue."""
    inputs = InputTables(spark, data)
    recommender = inputs.recommender(model_dir)
    model_inputs = recommender.inputs
    return approximate_top_k(
        model_inputs.users(inputs.positives),
        model_inputs.items,
        recommender.model,
        k,
        settings,
    )


def content_baseline_top_k(
    spark: SparkSession, data: Tables, *, k: int = K
) -> DataFrame:
    """Recommend the unseen restaurants whose scaled features best match each user's training profile.

    This is the content-based baseline a trained model should outperform. The schema matches ``recommend_all_users``.
    """
    training_data = InputTables(spark, data).training_data(allow_empty=True)
    return training_data.inputs.recommend(training_data.split.train, k)


def score_pairs(
    spark: SparkSession, data: Tables, *, model_dir: str | None = None
) -> DataFrame:
    """Score every user-item pair in the train and test splits using the user's training profile.

    Returns ``user_id``, ``business_id``, ``score`` and ``probability`` (the sigmoid of the score).
    """
    recommender, split = InputTables(spark, data).under_test(model_dir)
    scored = recommender.score(
        split.pairs.select("user_id", "business_id"), split.train
    )
    return scored.withColumn("probability", sigmoid(col("score")))


def rerank_served_lists(
    spark: SparkSession, data: Tables, *, model_dir: str | None = None, k: int = K
) -> DataFrame:
    """Rerank all catalogue items in other rankers' lists by model score and keep the top ``k`` per list.

    Returns ``list_id``, ``rank``, ``business_id``, ``original_rank`` and ``score``. Lists whose user has no profile are
    dropped.
    """
    inputs = InputTables(spark, data)
    entries = explode_distinct_entries(
        inputs.table("served_lists").select("list_id", "user_id", "business_ids")
    )
    scored = inputs.recommender(model_dir).score(entries, inputs.positives)
    top_items = keep_top_k(scored, ["list_id"], "business_id", k)
    return top_items.select("list_id", "rank", "business_id", "original_rank", "score")


def dedupe_recommendations(
    spark: SparkSession, data: Tables, *, k: int = K
) -> DataFrame:
    """Drop nulls and duplicates from other rankers' lists and truncate each to ``k``, preserving order.

    Returns ``list_id``, ``rank``, ``business_id`` and ``original_rank`` (the position in the served list).
    """
    return explode_top_k_entries(
        read_table(spark, data, "served_lists")
        .select("list_id", "business_ids")
        .distinct(),
        k,
    )


def similar_restaurants(
    spark: SparkSession, data: Tables, *, model_dir: str | None = None, k: int = K
) -> DataFrame:
    """Find each restaurant's ``k`` nearest neighbours by embedding inner product, excluding self-matches.

    Returns ``business_id``, ``rank``, ``similar_id`` and ``score``.
    """
    return top_k_excluding_self(
        InputTables(spark, data).recommender(model_dir).item_embeddings, "similar_id", k
    )


def audience_for_new_restaurants(
    spark: SparkSession, data: Tables, *, model_dir: str | None = None, k: int = K
) -> DataFrame:
    """Find the top ``k`` users for every cold-start restaurant (one with no reviews) using its content features.

    Returns ``business_id``, ``rank``, ``user_id`` and ``score``.
    """
    inputs = InputTables(spark, data)
    recommender = inputs.recommender(model_dir)
    reviewed_ids = (
        inputs.interactions.filter("user_id is not null")
        .select("business_id")
        .distinct()
    )
    users = embed_sized(
        materialize_and_measure(recommender.inputs.users(inputs.positives)),
        recommender.model.user_tower,
    )
    return top_k(
        recommender.item_embeddings.frame.join(
            reviewed_ids, "business_id", "left_anti"
        ),
        users,
        k,
    )


def vector_top_k(
    spark: SparkSession, data: Tables, *, width: int = 64, k: int = K
) -> DataFrame:
    """Run an exact top-k similarity search among precomputed embeddings from any model.

    Only vectors of length ``width`` with all elements finite are included. Returns ``query_id``, ``rank``, ``match_id``
    and ``score``. Self-matches are excluded.
    """
    vectors = repartition_if_small(read_table(spark, data, "embeddings")).selectExpr(
        "vec_id as query_id", "cast(embedding as array<double>) as vector"
    )
    is_valid = (size("vector") == width) & forall("vector", is_finite)
    return top_k_excluding_self(
        materialize_and_measure(vectors.filter(is_valid)), "match_id", k
    )


def cluster_item_embeddings(
    spark: SparkSession,
    data: Tables,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    clusters: int = 16,
    seed: int = SEED,
) -> DataFrame:
    """Cluster restaurants into neighbourhood types by running k-means on their embeddings.

    Writes ``cluster_centres`` and ``cluster_assignments``. Returns each ``business_id`` with its ``cluster_no`` and its
    ``squared_distance`` to the cluster centroid.
    """
    folder = resolve_output_folder(spark, output_dir, "clusters")
    embeddings = materialize(
        InputTables(spark, data).recommender(model_dir).item_embeddings.frame
    )
    clustering = k_means(embeddings, clusters, seed)
    centres = local_table(
        spark,
        list(enumerate(clustering.centres.tolist())),
        "cluster_no int, centre array<double>",
    )
    write_table(centres, folder, "cluster_centres")
    return write_table(
        assign_clusters(embeddings, clustering).drop("vector"),
        folder,
        "cluster_assignments",
    )
