"""Shared CTEs and expressions for the DuckDB reference queries in the ``*_sql`` modules.

The queries define each job's expected output and are used only by tests. They read views named after the input tables
and rely on cross joins and global sorts, so they are suitable only for small datasets.
"""


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT statement."""
    return "with " + ",".join(parts[:-1]) + parts[-1]


def number(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast({expr} as double)"
    return f"case when regexp_full_match({expr}, '{pattern}') and isfinite({value}) then {value} end"


def parse_date_sql(expr: str) -> str:
    has_valid_format = rf"regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d') and {expr} not like '0000%'"
    return f"case when {has_valid_format} then try_strptime({expr}, '%Y-%m-%d %H:%M:%S') end"


def profiles_cte(name: str, positives_query: str, keys: str = "user_id") -> str:
    """Build a CTE that averages each feature over the positive reviews, grouped by ``keys``."""
    return f"""
{name} as (
    select {keys}, feature, count(*) as positives, avg(value) as value
    from ({positives_query}) join cells using (business_id) group by all)"""


def vectors_cte(
    name: str, source_table: str, keys: str, scaler: str = "model_features"
) -> str:
    return f"""
{name} as (
    select {keys}, list((ln(1 + greatest(value, 0)) - mean) / scale order by feature_no) as vector
    from {source_table} join {scaler} using (feature) group by all)"""


def tower(name: str, source_table: str, keys: str, tower_name: str) -> str:
    weights_query = (
        f"(select distinct * from model_weights where tower = '{tower_name}')"
    )
    return f"""
{name}_hidden as (
    select {keys}, list(greatest(bias + list_dot_product(weights, vector), 0) order by unit_no) as hidden
    from {source_table}, {weights_query} where layer_no = 1 group by all),
{name} as materialized (
    select {keys}, list(bias + list_dot_product(weights, hidden) order by unit_no) as vector
    from {name}_hidden, {weights_query} where layer_no = 2 group by all)"""


def embeddings_cte(name: str, source_table: str, keys: str, tower_name: str) -> str:
    return (
        vectors_cte(f"{name}_inputs", source_table, keys)
        + ","
        + tower(name, f"{name}_inputs", keys, tower_name)
    )


def user_embeddings(positives_query: str, keys: str = "user_id") -> str:
    return (
        profiles_cte("profiles", positives_query, keys)
        + ","
        + embeddings_cte("user_embeddings", "profiles", keys, "user")
    )


def all_scores_cte(
    name: str = "scores", users: str = "user_embeddings", items: str = "item_embeddings"
) -> str:
    return f"""
{name} as (
    select u.* exclude vector, business_id, list_dot_product(u.vector, i.vector) as score from {users} u, {items} i)"""


def rank(keys: str = "user_id", tiebreak_col: str = "business_id") -> str:
    return f"(row_number() over (partition by {keys} order by round(score, 6) desc, {tiebreak_col}))::int as rank"


IS_RESTAURANT = "list_contains([lower(trim(c, ' ')) for c in string_split(categories, ',')], 'restaurants')"
HAS_VALID_COORDINATES = "latitude between -85 and 85 and longitude between -180 and 180"

INTERACTIONS = f"""
interactions as (
    select review_id, user_id, business_id, stars as rating, stars - 2 as centered_rating,
        {parse_date_sql("review_date")} as review_date, coalesce(stars > 2, false)::int as label
    from (select *, if(isnan(rating), null, rating) as stars from reviews))"""

VALID_INTERACTIONS = f"""{INTERACTIONS},
used as (from interactions semi join item_features using (business_id) where user_id is not null)"""

SPLIT = f"""{VALID_INTERACTIONS},
dated as (from used where review_date is not null),
date_quantiles as (
    select share, epoch_ms(round(below + (place % 100) / 100 * (above - below))::bigint) as cutoff
    from (
        select share::int as share, share * (len(dates) - 1) as place,
            dates[place // 100 + 1] as below, dates[(place + 99) // 100 + 1] as above
        from (select list(epoch_ms(review_date) order by review_date) as dates from dated), range(101) t(share))),
split_rows as materialized (
    select dated.*, if(review_date <= cutoff, 'train', 'test') as split from dated, date_quantiles where share = 80),
train as (from split_rows where split = 'train'),
test as (from split_rows where split = 'test'),
training_rows as (from train where user_id in (select user_id from train where label = 1))"""

FEATURE_CELLS = f"""
cells as materialized (
    select business_id, feature, {number("cell")} as number, coalesce(number, 0) as value
    from item_features unpivot include nulls (cell for feature in (columns(* exclude business_id))))"""

FEATURES = f"""{FEATURE_CELLS},
census as (
    select feature, place, count(number) as numbers, count(number) / count(*) as share,
        count(number) * 10000 > count(*) as is_feature
    from cells join (select column_name as feature, row_number() over () as place from (describe item_features))
        using (feature)
    group by all),
features as (
    select feature, (row_number() over (order by place) - 1)::int as feature_no from census where is_feature)"""

FITTED_SCALER = """
scaler as (
    select feature, feature_no, count(*) as row_count, avg(x) as mean, if(min(x) = max(x), 1, stddev_pop(x)) as scale
    from (select feature, ln(1 + greatest(value, 0)) as x from training_rows join cells using (business_id))
        join features using (feature)
    group by all)"""

FITTED_VECTORS = ",".join(
    [
        FITTED_SCALER,
        profiles_cte("train_profiles", "from train where label = 1"),
        vectors_cte("user_vectors", "train_profiles", "user_id", "scaler"),
        vectors_cte("item_vectors", "cells", "business_id", "scaler"),
    ]
)

ITEM_EMBEDDINGS = embeddings_cte("item_embeddings", "cells", "business_id", "item")
SERVING_SCORES = ",".join(
    [
        VALID_INTERACTIONS,
        FEATURE_CELLS,
        ITEM_EMBEDDINGS,
        user_embeddings("from used where label = 1"),
        all_scores_cte(),
    ]
)
TRAIN_SCORES = ",".join(
    [
        SPLIT,
        FEATURES,
        ITEM_EMBEDDINGS,
        user_embeddings("from train where label = 1"),
        all_scores_cte(),
    ]
)

LIST_ENTRIES = """
lists as (select distinct * from served_lists),
entries as (
    select list_id, user_id, served_at, business_id, min(place)::int as original_rank,
        (row_number() over (partition by list_id order by min(place)))::int as rank
    from (select *, unnest(business_ids) as business_id, generate_subscripts(business_ids, 1) as place from lists)
    where business_id is not null
    group by list_id, user_id, served_at, business_id)"""

_JSON_RECORD = "if(json_valid(raw_line), raw_line, null)::json as record"

REVIEW_LINES = f"""
review_lines as (
    select line_id, received_at, review_id, user_id, business_id, {number("stars")} as rating,
        rating - 2 as centered_rating, {parse_date_sql("date_text")} as review_date
    from (
        select *, record ->> 'review_id' as review_id, record ->> 'user_id' as user_id,
            record ->> 'business_id' as business_id, record ->> 'rating' as stars, record ->> 'review_date' as date_text
        from (select *, {_JSON_RECORD} from review_feed))
    where user_id is not null and business_id is not null),
newest_reviews as (
    select *, count(*) over (partition by review_id) as deliveries from review_lines where review_id is not null
    qualify line_id = max(line_id) over (partition by review_id))"""

CURRENT_REVIEWS = f"""{INTERACTIONS},{REVIEW_LINES},
current_reviews as (
    select distinct review_id, user_id, business_id, rating from interactions anti join newest_reviews using (review_id)
    union all
    select review_id, user_id, business_id, rating from newest_reviews)"""

BUSINESS_LINES = f"""
business_lines as (
    select line_id, business_id, {number("lat")} as latitude, {number("lon")} as longitude, categories
    from (
        select line_id, record ->> 'business_id' as business_id, record ->> 'latitude' as lat,
            record ->> 'longitude' as lon, record ->> 'categories' as categories
        from (select *, {_JSON_RECORD} from business_feed))
    where business_id is not null),
newest_businesses as (from business_lines qualify line_id = max(line_id) over (partition by business_id))"""

FEATURE_LINES = """
csv_lines as (
    select *, [
        if(cell like '"%"', replace(cell[2:-2], '""', '"'), cell)
        for cell in regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] as parts
    from feature_files),
headers as (select file_name, [trim(part, ' ') for part in parts] as header from csv_lines where line_no = 1),
records as (
    select line_id, header, parts, parts[list_position(header, 'business_id')] as business_id
    from csv_lines join headers using (file_name)
    where line_no > 1 and len(parts) = len(header) and business_id != '')"""
