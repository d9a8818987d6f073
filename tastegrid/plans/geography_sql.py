"""DuckDB reference queries for the geography jobs.

These queries use no grid index. Each restaurant is joined to every edge of every feature with a nearby bounding box,
and areas are computed from the angles swept by whole polygon rings.
"""

from tastegrid.operators.map_layers import LAYERS, SHAPE_OF
from tastegrid.plans.shared_sql import HAS_VALID_COORDINATES, IS_RESTAURANT, build_query

_VALIDATED_FEATURES = f"""
shaped as (
    select layer, feature_id, fclass, paths, count(*) as copies, flatten(paths) as points,
        case when layer in {LAYERS["point"]} then 'point' when layer in {LAYERS["line"]} then 'line'
            when layer in {LAYERS["area"]} then 'area' end as shape
    from map_features group by layer, feature_id, fclass, paths),
judged as (
    select *,
        case
            when shape is null then 'unknown_layer'
            when coalesce(len(paths), 0) = 0 then 'no_geometry'
            when len([1 for p in points if p.lon between -180 and 180 and p.lat between -85 and 85]) < len(points)
                then 'bad_coordinate'
            when len(paths) > len([1 for p in paths if case shape
                when 'point' then len(paths) = 1 and len(p) = 1
                when 'line' then len(p) >= 2
                else len(p) >= 4 and p[1] = p[-1] end]) then 'bad_shape'
            else 'sound'
        end as status
    from shaped),
sound as (
    select *, len(points)::int as vertices,
        list_min([p.lon for p in points]) as min_lon, list_min([p.lat for p in points]) as min_lat,
        list_max([p.lon for p in points]) as max_lon, list_max([p.lat for p in points]) as max_lat
    from judged where status = 'sound')"""


def surroundings_cte(source: str, key: str = "business_id") -> str:
    """Build the CTEs ``touching`` (one row per ``source`` restaurant, feature and radius) and ``by_layer`` (zero-filled totals)."""
    layer_values = ", ".join(str(pair) for pair in SHAPE_OF.items())
    return f"""{_VALIDATED_FEATURES},
sites as (
    select {key}, latitude, longitude, radians(6371008.8) as north, north * cos(radians(latitude)) as east
    from (select * from {source} where {IS_RESTAURANT} and {HAS_VALID_COORDINATES})),
discs as (from (values (100), (200), (500)) t(radius_m)),
edges as (
    select layer, feature_id, path_no, path[i] as a, path[least(i + 1, len(path))] as b
    from (
        select *, unnest(range(1, greatest(len(path), 2))) as i
        from (select layer, feature_id, unnest(paths) as path, generate_subscripts(paths, 1) as path_no from sound))),
projected as (
    select {key}, layer, feature_id, fclass, shape, path_no,
        (a.lon - longitude) * east as x1, (a.lat - latitude) * north as y1,
        (b.lon - longitude) * east as x2, (b.lat - latitude) * north as y2
    from sites
        join sound on latitude between min_lat - 0.005 and max_lat + 0.005
            and longitude between min_lon - 0.06 and max_lon + 0.06
        join edges using (layer, feature_id)),
solved as (
    select *, x2 - x1 as dx, y2 - y1 as dy, dx * dx + dy * dy as qa, x1 * dx + y1 * dy as qb,
        sqrt(greatest(qa * radius_m * radius_m - (x1 * y2 - y1 * x2) ** 2, 0)) as root
    from projected, discs),
cut as (
    select *, if(qa > 0, least(greatest(-qb / qa, 0), 1), 0) as t0,
        if(qa > 0, least(greatest((-qb - root) / qa, 0), 1), 0) as t1,
        if(qa > 0, least(greatest((-qb + root) / qa, 0), 1), 0) as t2
    from solved),
rings as (
    select {key}, layer, feature_id, fclass, shape, radius_m, if(path_no = 1, 1, -1) as sign,
        sqrt(min((x1 + t0 * dx) ** 2 + (y1 + t0 * dy) ** 2)) as gap,
        abs(sum(atan2(x1 * y2 - y1 * x2, x1 * x2 + y1 * y2))) > pi() as encloses,
        sum((t2 - t1) * sqrt(qa)) as metres,
        abs(sum(px * qy - py * qx + radius_m * radius_m * (
            if(t1 > 0, atan2(x1 * py - y1 * px, x1 * px + y1 * py), 0)
            + if(t2 < 1, atan2(qx * y2 - qy * x2, qx * x2 + qy * y2), 0)))) / 2 as square_metres
    from (select *, x1 + t1 * dx as px, y1 + t1 * dy as py, x1 + t2 * dx as qx, y1 + t2 * dy as qy from cut)
    group by {key}, layer, feature_id, fclass, shape, radius_m, path_no),
touching as (
    select {key}, layer, feature_id, fclass, shape, radius_m,
        if(shape = 'area' and sum(sign * encloses::int) = 1, 0, min(gap)) as distance_m,
        case shape when 'line' then sum(metres) when 'area' then sum(sign * square_metres) end as extent
    from rings group by {key}, layer, feature_id, fclass, shape, radius_m
    having distance_m <= radius_m),
by_layer as (
    select {key}, layer, shape, radius_m, count(feature_id) as feature_count,
        if(shape = 'point', null, coalesce(sum(extent), 0)) as extent
    from (from sites, discs, (values {layer_values}) t(layer, shape)) left join touching using ({key}, layer, shape, radius_m)
    group by {key}, layer, shape, radius_m)"""


MATRIX_COLUMNS = ", ".join(
    f"max({column}) filter (layer = '{layer}' and radius_m = {radius}) as {layer}_{radius}_{measure}"
    for layer, shape in SHAPE_OF.items()
    for radius in (100, 200, 500)
    for column, measure in (
        ("feature_count", "count"),
        ("extent", {"line": "len", "area": "area"}.get(shape)),
    )
    if measure
)
_SURROUNDINGS = surroundings_cte("businesses")

MAP_FEATURE_STATUS = build_query(
    _VALIDATED_FEATURES,
    """
    select layer, feature_id, judged.copies, judged.shape, judged.status, vertices, min_lon, min_lat, max_lon, max_lat
    from judged left join sound using (layer, feature_id)""",
)

FEATURE_MATRIX = build_query(
    _SURROUNDINGS,
    f" select business_id, {MATRIX_COLUMNS} from by_layer group by business_id",
)

FEATURES_IN_RADIUS = build_query(
    _SURROUNDINGS,
    """
    select business_id, layer, feature_id, fclass, min(distance_m) as distance_m, min(radius_m) as radius_m
    from touching group by business_id, layer, feature_id, fclass""",
)

POINT_DENSITY = build_query(
    _SURROUNDINGS,
    " select * exclude (shape, extent) from by_layer where shape = 'point'",
)

LINE_COVERAGE = build_query(
    _SURROUNDINGS,
    " select * exclude (shape, extent), extent as length_m from by_layer where shape = 'line'",
)

AREA_COVERAGE = build_query(
    _SURROUNDINGS,
    " select * exclude (shape, extent), extent as area_m2 from by_layer where shape = 'area'",
)

MEASURES_BY_CLASS = build_query(
    _SURROUNDINGS,
    """
    select business_id, layer, coalesce(fclass, 'unknown') as fclass, radius_m, count(*) as feature_count,
        sum(extent) filter (shape = 'line') as length_m, sum(extent) filter (shape = 'area') as area_m2
    from touching group by all""",
)
