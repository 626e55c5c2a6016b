"""DuckDB SQL reference queries for ``plans.tracking``."""

from plumecast.plans.common_sql import render_each, nan_to_null

_LAYERS = "(SELECT *, unnest(layers) AS layer, generate_subscripts(layers, 1) AS layer_no FROM published_models)"

MODEL_NUMBERS = f"""
    SELECT pollutant, 'weights' AS kind, layer_no, output_no, input_no,
        if(layer_no = 1, features[input_no], NULL) AS feature, weights[input_no] AS stored_value
    FROM (SELECT *, generate_subscripts(weights, 1) AS input_no
        FROM (SELECT *, unnest(layer.weights) AS weights, generate_subscripts(layer.weights, 1) AS output_no
            FROM {_LAYERS}))
    UNION ALL SELECT pollutant, 'bias', layer_no, generate_subscripts(layer.bias, 1), 0, NULL, unnest(layer.bias)
        FROM {_LAYERS}
    """ + render_each(
    """UNION ALL SELECT pollutant, 'feature_{0}', 0, 0, generate_subscripts(features, 1), unnest(features),
        unnest(feature_{0}) FROM published_models
    UNION ALL SELECT pollutant, 'target_{0}', 0, generate_subscripts(target_{0}, 1), 0, NULL, unnest(target_{0})
        FROM published_models""",
    ("mean", "scale"),
    " ",
)

_RUNS = f"""(
    SELECT * REPLACE ({nan_to_null("rmse")} AS rmse, {nan_to_null("smape")} AS smape),
        {nan_to_null("params.learning_rate")} AS learning_rate
    FROM training_runs)"""

RUN_METRICS = f"""
    WITH numbers AS (
        SELECT run_id, 'rmse' AS metric, 0 AS epoch, rmse AS value FROM training_runs
        UNION ALL SELECT run_id, 'smape', 0, smape FROM training_runs
        UNION ALL SELECT run_id, 'train_loss', generate_subscripts(train_loss, 1), unnest(train_loss) FROM training_runs
        UNION ALL SELECT run_id, 'val_loss', generate_subscripts(val_loss, 1), unnest(val_loss) FROM training_runs)
    SELECT run_id, metric, epoch, run_name, learning_rate, value AS metric_value
    FROM numbers JOIN {_RUNS} USING (run_id) WHERE NOT isnan(value)"""

EARLY_STOPPING_POINTS = f"""
    WITH losses AS (
        SELECT run_id, epoch, {nan_to_null("loss")} AS loss
        FROM (SELECT run_id, generate_subscripts(val_loss, 1) AS epoch, unnest(val_loss) AS loss FROM training_runs)),
    marked AS (
        SELECT *, loss < coalesce(min(loss) OVER (PARTITION BY run_id ORDER BY epoch
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf'::DOUBLE) AS improves FROM losses),
    walked AS (
        SELECT *, max(epoch) FILTER (improves) OVER (PARTITION BY run_id ORDER BY epoch) AS best_epoch,
            epoch - coalesce(best_epoch, 0) = 20 AS stops, epoch = max(epoch) OVER (PARTITION BY run_id) AS is_last
        FROM marked),
    ends AS (FROM walked WHERE stops OR is_last QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch) = 1)
    SELECT run_id, coalesce(epoch, 0) AS stop_epoch, coalesce(stops, false) AS stopped_early, best_epoch,
        val_loss[best_epoch] AS best_val_loss, {nan_to_null("train_loss[best_epoch]")} AS best_train_loss
    FROM training_runs LEFT JOIN ends USING (run_id)"""

BEST_TRIAL_PER_SEARCH = f"""
    WITH scored AS (FROM {_RUNS} JOIN ({EARLY_STOPPING_POINTS}) USING (run_id))
    SELECT * FROM (SELECT search_id, count(*) AS n_runs, count(best_val_loss) AS n_scored FROM scored GROUP BY ALL)
    LEFT JOIN (
        SELECT search_id, run_id AS best_run_id, best_val_loss, learning_rate, rmse, smape
        FROM scored WHERE best_val_loss IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY best_val_loss, run_id) = 1) USING (search_id)"""
