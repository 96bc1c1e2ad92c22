"""DuckDB reference queries for the sweep config and run log jobs."""

_DOCUMENTS = """
documents AS MATERIALIZED (
    SELECT path, regexp_replace(path, '/[^/]*$', '') AS run_dir, regexp_extract(path, '[^/]*$') AS name, body
    FROM run_files WHERE json_valid(body) AND starts_with(ltrim(body), '{')
),
logs AS (FROM documents WHERE starts_with(path, 'results/')),
sweeps AS (FROM documents WHERE starts_with(path, 'configs/'))
"""

_SCORES = ", ".join(
    f"(scores.body ->> '$.{metric}.{split}')::DOUBLE AS {metric.lower()}_{split}"
    for metric in ("RMSE", "MAE", "R2", "Pearson")
    for split in ("test", "val")
)

_RUNS = f"""
{_DOCUMENTS},
runs AS (
    SELECT run_dir,
           coalesce(training.body ->> '$.data_config.val_and_test_from', training.body ->> '$.data_config.val_from')
               AS target_contexts,
           training.body ->> '$.data_config.preprocessing_type' AS preprocessing_type,
           training.body ->> '$.model_id' AS model_id, (training.body ->> '$.trial')::BIGINT AS trial,
           split_part(training.body ->> '$.training_time', ' ', 1)::DOUBLE AS minutes,
           try_cast(split_part(training.body ->> '$.peak_memory', ' ', 1) AS DOUBLE) AS peak_mb, {_SCORES}
    FROM logs AS training JOIN logs AS scores USING (run_dir)
    WHERE training.name = 'training_log.json' AND scores.name = 'evaluation_log.json' AND target_contexts <> ''
)
"""

_RANKING = ", ".join(
    f"CASE WHEN (SELECT count(*) = count({metric}_{split}) FROM runs) THEN {metric}_{split} END {direction}"
    for metric, direction in (("rmse", "ASC"), ("mae", "ASC"), ("r2", "DESC"))
    for split in ("test", "val")
)

RANKED_RUNS = f"""
WITH {_RUNS}
SELECT *, row_number() OVER (PARTITION BY target_contexts, preprocessing_type ORDER BY {_RANKING}, run_dir) AS place
FROM runs
"""

BEST_RUNS = f"""
WITH {_RUNS}
SELECT target_contexts, preprocessing_type, model_id, trial, metric, run_dir, val_score, test_score,
       count(*) OVER rivals AS n_runs
FROM (SELECT *, unnest(['RMSE', 'MAE', 'R2']) AS metric, unnest([rmse_val, mae_val, r2_val]) AS val_score,
             unnest([rmse_test, mae_test, r2_test]) AS test_score FROM runs)
WHERE val_score IS NOT NULL
WINDOW rivals AS (PARTITION BY target_contexts, preprocessing_type, model_id, trial, metric)
QUALIFY row_number() OVER (rivals ORDER BY CASE WHEN metric = 'R2' THEN -val_score ELSE val_score END, run_dir) = 1
"""

CONFIG_GROUPS = f"""
WITH {_DOCUMENTS},
configs AS (
    SELECT run_dir, (body ->> '$.trial')::BIGINT AS trial,
           list_sort(list([node.fullkey, coalesce(node.atom::VARCHAR, node.type)])) AS leaves
    FROM logs, LATERAL json_tree(body) AS node
    WHERE name = 'training_log.json' AND regexp_matches(node.fullkey, '^.."?(data_config|model_id|model_args|compile)')
    GROUP BY 1, 2
)
SELECT run_dir, trial, min(run_dir) OVER alike AS first_run, count(*) OVER alike AS n_runs,
       count(DISTINCT trial) OVER alike AS n_trials
FROM configs WINDOW alike AS (PARTITION BY leaves)
"""

LEARNING_CURVES = f"""
WITH {_DOCUMENTS},
epochs AS (
    SELECT run_dir, (entry ->> 'epoch')::BIGINT AS epoch, (entry ->> 'train_rmse')::DOUBLE AS train_rmse,
           (entry ->> 'val_rmse')::DOUBLE AS val_rmse, (entry ->> 'seconds')::DOUBLE AS duration,
           batch_size * (entry ->> 'batches')::DOUBLE / duration AS throughput
    FROM (SELECT run_dir, (body ->> 'batch_size')::DOUBLE AS batch_size, unnest(body -> '$.epochs[*]') AS entry,
                 unnest(range(len(body -> '$.epochs[*]'))) AS entry_no
          FROM logs WHERE name = 'epochs.json')
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY run_dir, epoch)
)
SELECT run_dir, count(*) AS n_epochs, arg_max_null(train_rmse, epoch) AS last_train_rmse,
       first(epoch ORDER BY val_rmse, epoch) FILTER (val_rmse IS NOT NULL) AS best_epoch,
       min(val_rmse) AS best_val_rmse,
       list_avg((list(throughput ORDER BY epoch) FILTER (duration > 0))[2:]) AS rows_per_second
FROM epochs GROUP BY run_dir
"""


def _entries(field_name: str, index_col: str) -> str:
    array_expr = f"body -> '$.{field_name}[*]'"
    return f"(SELECT path, unnest({array_expr}) AS entry, unnest(range(len({array_expr}))) AS {index_col} FROM sweeps)"


DATA_CONFIG_VALIDATION = f"""
WITH {_DOCUMENTS},
fields AS (
    SELECT path, data_no, (entry ->> 'training_contexts') IS NOT NULL AS has_contexts,
           (entry ->> 'shard_root') IS NOT NULL AS has_root, (entry ->> 'data_sources') IS NOT NULL AS has_sources,
           entry ->> 'storage' AS storage, entry ->> 'val_and_test_from' AS both_from, entry ->> 'val_from' AS val_from
    FROM {_entries("data_configs", "data_no")}
)
SELECT path, data_no,
       CASE WHEN has_contexts AND (has_root OR has_sources) THEN 'both_sources'
            WHEN has_root <> has_sources THEN 'half_store'
            WHEN NOT (has_contexts OR has_root OR has_sources) THEN 'no_source'
            WHEN storage NOT IN ('on_disk', 'in_memory') THEN 'bad_storage' ELSE 'ok' END AS verdict,
       CASE WHEN both_from IS NOT NULL THEN 3 WHEN val_from IS NOT NULL THEN 2 ELSE 1 END::BIGINT AS n_folds,
       CASE WHEN lower(coalesce(both_from, val_from)) <> 'all' THEN coalesce(both_from, val_from) END AS held_out_from
FROM fields
"""
