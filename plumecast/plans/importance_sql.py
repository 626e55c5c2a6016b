"""DuckDB SQL reference queries for the exact results of ``plans.importance``."""

from plumecast.plans.common_sql import EXAMPLES, MODELS

SHAPLEY_IMPORTANCE_LINEAR = f"""
    WITH inputs AS (
        SELECT features[i] AS feature, places[i] AS place,
            list_avg(list_transform(layers[1].weights, lambda row: abs(row[i]))) / feature_scale[i] AS slope
        FROM (SELECT *, generate_subscripts(features, 1) AS i FROM {MODELS} WHERE pollutant = 'O3')),
    distances AS (
        SELECT place, abs(value - avg(value) OVER (PARTITION BY place)) AS distance
        FROM (SELECT unnest(x) AS value, generate_subscripts(x, 1) AS place
            FROM {EXAMPLES} WHERE pollutant = 'O3' AND split = 'train'))
    SELECT feature, count(*) AS n_rows, avg(slope * distance) AS importance,
        row_number() OVER (ORDER BY importance DESC, feature)::INT AS feature_rank
    FROM inputs JOIN distances USING (place) GROUP BY feature"""
