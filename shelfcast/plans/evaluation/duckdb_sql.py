"""What the evaluation queries compute, stated in plain DuckDB SQL. The tests compare the two."""

from shelfcast.plans.evaluation.learning_curves import LOGGED_METRICS

VALIDATED_FORECASTS = """
    SELECT DISTINCT ON (run_id, store_nbr, family, pred_start) *,
           CASE WHEN predictions IS NULL THEN 'no predictions' WHEN len(predictions) <> 16 THEN 'wrong length'
                WHEN len([p FOR p IN predictions IF isfinite(p)]) <> 16 THEN 'not finite' END AS reason
    FROM run_forecasts
"""

UNSCORABLE_FORECASTS = f"SELECT * EXCLUDE (predictions) FROM ({VALIDATED_FORECASTS}) WHERE reason IS NOT NULL"

SCORED_CELLS = f"""
    WITH predicted AS (
        SELECT run_id, store_nbr, family, pred_start, unnest(range(1, 17))::INT AS horizon_day,
               pred_start + unnest(range(16))::INT AS date, greatest(unnest(predictions), 0) AS prediction
        FROM ({VALIDATED_FORECASTS}) WHERE reason IS NULL
    )
    SELECT predicted.*, actual, greatest(coalesce(actual, 0), 0) AS target,
           ln(1 + prediction) - ln(1 + target) AS log_error
    FROM predicted
    LEFT JOIN (SELECT store_nbr, family, date, avg(sales) AS actual FROM sales_train GROUP BY ALL)
        USING (store_nbr, family, date)
"""

_SEGMENT_METRICS = """
    SELECT run_id, sqrt(avg(log_error * log_error)) AS rmsle, avg(abs(prediction - target)) AS mae,
           CASE WHEN min(target) < max(target) THEN 1 - avg(pow(prediction - target, 2)) / var_pop(target)
                ELSE bool_and(prediction = target)::INT END AS r2
    FROM cells WHERE horizon_day BETWEEN {} AND {} GROUP BY run_id
"""

RUN_TEST_METRICS = f"""
    WITH cells AS ({SCORED_CELLS}),
    moments AS (
        SELECT run_id, count(*) // 16 AS n_forecasts, sqrt(avg(pow(prediction - target, 2))) AS overall_rmse,
               avg(prediction) AS mean_prediction, avg(target) AS mean_target,
               stddev_pop(prediction) AS std_prediction, stddev_pop(target) AS std_target
        FROM cells GROUP BY run_id
    ),
    days AS (
        SELECT run_id, list(rmsle ORDER BY horizon_day) AS per_day_rmsle
        FROM (SELECT run_id, horizon_day, sqrt(avg(log_error * log_error)) AS rmsle FROM cells GROUP BY ALL)
        GROUP BY run_id
    )
    SELECT run_id, n_forecasts, o.rmsle AS overall_rmsle, o.r2 AS overall_r2, o.mae AS overall_mae, overall_rmse,
           a.rmsle AS public_rmsle, a.r2 AS public_r2, a.mae AS public_mae,
           b.rmsle AS private_rmsle, b.r2 AS private_r2, b.mae AS private_mae,
           mean_prediction, mean_target, std_prediction, std_target, per_day_rmsle
    FROM moments JOIN days USING (run_id)
    JOIN ({_SEGMENT_METRICS.format(1, 16)}) o USING (run_id)
    JOIN ({_SEGMENT_METRICS.format(1, 5)}) a USING (run_id)
    JOIN ({_SEGMENT_METRICS.format(6, 16)}) b USING (run_id)
"""

RUN_ERROR_ANALYSIS = f"""
    SELECT run_id, count(*) AS n_cells, avg(abs(log_error)) AS mean_absolute_error, stddev_pop(log_error) AS std_errors,
           max(abs(log_error)) AS max_absolute_error, quantile_cont(abs(log_error), 0.95) AS percentile_95_error,
           quantile_cont(abs(log_error), 0.99) AS percentile_99_error
    FROM ({SCORED_CELLS}) GROUP BY run_id
"""

ERRORS_BY_HORIZON_DAY = f"""
    SELECT run_id, horizon_day, count(*) AS n_cells, sqrt(avg(log_error * log_error)) AS rmsle,
           avg(abs(prediction - target)) AS mae,
           {", ".join(f"quantile_cont(abs(log_error), 0.{p}) AS p{p}" for p in (25, 50, 75, 90, 95))}
    FROM ({SCORED_CELLS}) GROUP BY ALL
"""

ERRORS_BY_SERIES = f"""
    SELECT run_id, store_nbr, family, pred_start, sqrt(avg(log_error * log_error)) AS rmsle,
           sqrt(avg(log_error * log_error) FILTER (horizon_day <= 5)) AS public_rmsle,
           sqrt(avg(log_error * log_error) FILTER (horizon_day > 5)) AS private_rmsle
    FROM ({SCORED_CELLS}) GROUP BY ALL
"""

ERROR_BOX_SUMMARY = f"""
    WITH cells AS (
        SELECT run_id, CASE WHEN horizon_day <= 5 THEN 'public' ELSE 'private' END AS segment, log_error AS e
        FROM ({SCORED_CELLS})
    ),
    boxes AS (
        SELECT run_id, segment, quantile_cont(e, 0.25) AS q1, quantile_cont(e, 0.5) AS median,
               quantile_cont(e, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM cells GROUP BY run_id, segment
    )
    SELECT run_id, segment, count(*) AS n_cells, q1, median, q3, least(min(e) FILTER (e >= low), q1) AS whisker_low,
           greatest(max(e) FILTER (e <= high), q3) AS whisker_high, count(*) FILTER (e < low OR e > high) AS n_outliers
    FROM cells JOIN boxes USING (run_id, segment) GROUP BY run_id, segment, q1, median, q3
"""

ERROR_HISTOGRAM = f"""
    WITH cells AS (SELECT run_id, log_error AS e FROM ({SCORED_CELLS})),
    ranges AS (
        SELECT run_id, min(e) - 0.5 * (min(e) = max(e))::INT AS lo, max(e) + 0.5 * (min(e) = max(e))::INT AS hi
        FROM cells GROUP BY run_id
    ),
    binned AS (
        SELECT run_id, least(floor(50 * (e - lo) / (hi - lo)), 49)::INT AS bin, count(*) AS n
        FROM cells JOIN ranges USING (run_id) GROUP BY ALL
    )
    SELECT run_id, bin, lo, hi, coalesce(n, 0) AS n_cells
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN binned USING (run_id, bin)
"""

PARSED_RUNS = """
    SELECT *,
           CASE WHEN json_type(try_cast(config_json AS JSON)) = 'OBJECT' THEN config_json::JSON END AS config,
           CASE WHEN json_type(try_cast(history_json AS JSON)) = 'OBJECT' THEN history_json::JSON END AS history
    FROM model_runs WHERE run_name <> 'evaluation_results'
"""

SAVED_RUN_CATALOGUE = f"""
    SELECT run_id, run_name,
           CASE WHEN config_json IS NULL THEN 'missing' WHEN config IS NULL THEN 'broken' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN coalesce(config ->> 'model_type', 'cnn') END AS model_type,
           CASE WHEN status = 'ok' THEN coalesce((config ->> 'timesteps')::INT, 200) END AS timesteps,
           CASE WHEN status = 'ok' THEN coalesce((config ->> 'latent_dim')::INT, 32) END AS latent_dim,
           CASE WHEN status = 'ok' THEN coalesce((config ->> 'dropout')::DOUBLE, 0.25) END AS dropout,
           CASE WHEN status = 'ok' THEN coalesce((config ->> 'batch_size')::INT, 32) END AS batch_size,
           (config ->> 'lr')::DOUBLE AS lr,
           status = 'ok'
               AND row_number() OVER (PARTITION BY status ORDER BY saved_at DESC, run_id DESC) = 1 AS is_latest
    FROM ({PARSED_RUNS})
"""

_HISTORY_VALUE_TEMPLATE = "list_filter([(history ->> format('$.{}', epoch - 1))::DOUBLE], lambda x: isfinite(x))[1]"

EPOCH_SUMMARY = f"""
    SELECT run_id, epoch,
           {_HISTORY_VALUE_TEMPLATE.format("train_losses[{}]")} AS train_loss,
           {_HISTORY_VALUE_TEMPLATE.format("val_losses[{}]")} AS val_loss,
           {_HISTORY_VALUE_TEMPLATE.format("train_metrics[{}].overall_rmsle")} AS train_rmsle,
           {_HISTORY_VALUE_TEMPLATE.format("val_metrics[{}].overall_rmsle")} AS val_rmsle,
           {_HISTORY_VALUE_TEMPLATE.format("train_metrics[{}].overall_r2")} AS train_r2,
           {_HISTORY_VALUE_TEMPLATE.format("val_metrics[{}].overall_r2")} AS val_r2,
           {_HISTORY_VALUE_TEMPLATE.format("val_metrics[{}].public_rmsle")} AS val_public_rmsle,
           {_HISTORY_VALUE_TEMPLATE.format("val_metrics[{}].private_rmsle")} AS val_private_rmsle
    FROM (
        SELECT *, unnest(range(json_array_length(history, 'train_losses')::INT))::INT + 1 AS epoch FROM ({PARSED_RUNS})
    )
"""

VALIDATION_SCORES = f"""
    SELECT run_id, epoch, {_HISTORY_VALUE_TEMPLATE.format("val_metrics[{}].overall_rmsle")} AS score
    FROM (
        SELECT *, unnest(range(json_array_length(history, 'val_metrics')::INT))::INT + 1 AS epoch FROM ({PARSED_RUNS})
    )
"""

EARLY_STOPPING_REPLAY = f"""
    WITH judged AS (
        SELECT *, score < coalesce(min(score) OVER (
            PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 'infinity') AS improves
        FROM ({VALIDATION_SCORES})
    ),
    progress AS (
        SELECT *, max(epoch) FILTER (improves) OVER so_far AS best_epoch, min(score) OVER so_far AS best_val_rmsle,
               epoch - coalesce(best_epoch, 0) AS epochs_since_best
        FROM judged WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch)
    )
    SELECT run_id, max(epoch) OVER run AS n_epochs, min(epoch) FILTER (epochs_since_best = 5) OVER run AS stop_epoch,
           best_epoch, best_val_rmsle, epochs_since_best
    FROM progress WINDOW run AS (PARTITION BY run_id) QUALIFY epoch = coalesce(stop_epoch, n_epochs)
"""

_FINITE_OR_NULL_TEMPLATE = "list_filter([({})::DOUBLE], lambda x: isfinite(x))[1]"

TRAINING_CURVES = f"""
    WITH epochs AS (
        SELECT *, unnest(range(json_array_length(history, split || '_metrics')::INT))::INT AS place
        FROM (SELECT run_id, history, unnest(['train', 'val']) AS split FROM ({PARSED_RUNS}))
    )
    SELECT run_id, place + 1 AS epoch, split,
           {_FINITE_OR_NULL_TEMPLATE.format("history ->> format('$.{}_losses[{}]', split, place)")} AS loss,
           {", ".join(_FINITE_OR_NULL_TEMPLATE.format(f"metrics ->> '{name}'") + f" AS {name}" for name in LOGGED_METRICS)}
    FROM (SELECT *, history -> format('$.{{}}_metrics[{{}}]', split, place) AS metrics FROM epochs)
"""

LAST_EPOCH_HORIZON_ERRORS = f"""
    WITH last_epochs AS (
        SELECT run_id, json_array_length(history, 'val_metrics')::INT AS epoch,
               history ->> '$.val_metrics[#-1].per_day_rmsle[*]' AS scores
        FROM ({PARSED_RUNS})
    )
    SELECT run_id, epoch, horizon_day, if(horizon_day <= 5, 'public', 'private') AS segment,
           {_FINITE_OR_NULL_TEMPLATE.format("scores[horizon_day]")} AS val_rmsle
    FROM (SELECT *, unnest(range(len(scores)))::INT + 1 AS horizon_day FROM last_epochs)
"""

BEST_EPOCH_METRICS = f"""
    SELECT run_id, best_epoch, {", ".join(LOGGED_METRICS)}
    FROM ({EARLY_STOPPING_REPLAY}) JOIN ({TRAINING_CURVES}) USING (run_id) WHERE split = 'val' AND epoch = best_epoch
"""

LEARNING_RATE_SCHEDULE = f"""
    WITH RECURSIVE scores AS MATERIALIZED ({VALIDATION_SCORES}),
    replay (run_id, epoch, score, halvings, best, stalled) AS (
        SELECT run_id, 0, NULL::DOUBLE, 0, 'infinity'::DOUBLE, 0 FROM scores WHERE epoch = 1
        UNION ALL
        SELECT s.run_id, s.epoch, s.score, halvings + (stalled = 3)::INT,
               if(s.score < best * (1 - 1e-4), s.score, best), if(s.score < best * (1 - 1e-4), 0, stalled % 3 + 1)
        FROM replay r JOIN scores s ON s.run_id = r.run_id AND s.epoch = r.epoch + 1
    )
    SELECT run_id, epoch, score AS val_rmsle, pow(0.5, halvings) AS lr_scale,
           (config ->> 'lr')::DOUBLE * lr_scale AS lr, stalled = 3 AS halved_after
    FROM replay JOIN ({PARSED_RUNS}) USING (run_id) WHERE epoch > 0
"""

MODEL_LEADERBOARD = f"""
    SELECT run_id, row_number() OVER (ORDER BY round(overall_rmsle, 11), run_id) AS rank, run_name,
           coalesce(config ->> 'model_type', 'cnn') AS model_type, n_forecasts, overall_rmsle, overall_r2,
           public_rmsle, private_rmsle, val_rmsle, (config ->> 'lr')::DOUBLE AS lr,
           (config ->> 'latent_dim')::INT AS latent_dim, (config ->> 'dropout')::DOUBLE AS dropout,
           (config ->> 'batch_size')::INT AS batch_size, overall_rmsle - 0.514 AS benchmark_gap
    FROM ({PARSED_RUNS}) JOIN ({RUN_TEST_METRICS}) USING (run_id)
    LEFT JOIN (SELECT run_id, min(score) AS val_rmsle FROM ({VALIDATION_SCORES}) GROUP BY run_id) USING (run_id)
    WHERE config IS NOT NULL
"""

MODEL_TYPE_SUMMARY = f"""
    SELECT model_type, count(*) AS n_runs, avg(overall_rmsle) AS mean_rmsle, min(overall_rmsle) AS min_rmsle,
           max(overall_rmsle) AS max_rmsle
    FROM ({MODEL_LEADERBOARD}) GROUP BY model_type
"""
