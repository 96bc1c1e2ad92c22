"""DuckDB SQL equivalents of the storage jobs, excluding output that depends on file layout or a random split."""

from respframe.plans.ingest_sql import LONG_ROWS
from respframe.plans.inputs_sql import ABS_SUM, LABELLED
from respframe.plans.splitting_sql import context_match_condition

STORE_CONTENTS = f"""
WITH {LABELLED}
SELECT dataset, context, split, count(*) AS n_rows,
       len(list_distinct(flatten(list(DISTINCT string_split(perturbation, '+'))))) AS n_components,
       count(DISTINCT readout) AS n_readouts, {ABS_SUM}
FROM labelled GROUP BY dataset, context, split
"""

PAIR_CHECKSUMS = f"""
SELECT dataset, context, perturbation, count(*) AS n_rows, {ABS_SUM}
FROM ({LONG_ROWS}) GROUP BY dataset, context, perturbation
"""

REPLACED_FOLDERS = f"""
WITH {LABELLED},
surviving AS (
    SELECT *, CASE WHEN delivery = 1 THEN 1 ELSE 2 END::BIGINT AS written_in FROM labelled
    QUALIFY written_in = max(written_in) OVER (PARTITION BY dataset, context)
)
SELECT dataset, context, split, written_in, count(*) AS n_rows, {ABS_SUM}
FROM surviving GROUP BY dataset, context, split, written_in
"""

REQUESTED_ROWS = f"""
WITH {LABELLED}
SELECT row_id, context, perturbation, readout, value, split FROM labelled
WHERE {context_match_condition("NRV", "LINE_01", "LINE_0104")}
"""

SHARD_CATALOG = f"""
WITH {LABELLED},
shards AS (
    SELECT dataset, context, split, count(*) AS n_rows,
           row_number() OVER (PARTITION BY dataset, context ORDER BY source_file, split, cut) - 1 AS shard_id,
           list_sort(list_distinct(flatten(list(DISTINCT string_split(perturbation, '+'))))) AS perturbations,
           list_sort(list(DISTINCT readout)) AS readouts,
           coalesce(list_sort(list(DISTINCT log_dose) FILTER (NOT isnan(log_dose))), []) AS log_doses,
           coalesce(list_sort(list(DISTINCT time_h) FILTER (NOT isnan(time_h))), []) AS times
    FROM (SELECT *, (row_number() OVER (PARTITION BY dataset, context, source_file, split ORDER BY row_id) - 1)
                    // 200000 AS cut
          FROM labelled)
    GROUP BY dataset, context, source_file, split, cut
)
SELECT dataset, context, shard_id, printf('%s_%s/shard_%06d.parquet', dataset, context, shard_id) AS shard_path,
       split, n_rows, perturbations, readouts, log_doses, times
FROM shards
"""

STORE_SIZES = f"""
SELECT split, sum(n_rows)::BIGINT AS n_rows, count(DISTINCT (dataset, context)) AS n_folders, count(*) AS n_shards,
       ceil(sum(n_rows) / 16384)::BIGINT AS n_batches
FROM ({SHARD_CATALOG}) GROUP BY split
"""

MIDDLE_SLICE = """
SELECT row_number() OVER (ORDER BY dataset, context, row_id) - 1 AS row_index,
       row_id, dataset, context, perturbation, readout, value
FROM responses
QUALIFY row_index >= count(*) OVER () // 3 AND row_index < count(*) OVER () // 2
"""

STORED_ROWS = f"""
{LABELLED},
stored AS (
    SELECT *, place % 200000 AS shard_row,
           dense_rank() OVER (PARTITION BY dataset, context ORDER BY source_file, split, place // 200000) - 1
               AS shard_id
    FROM (SELECT *, row_number() OVER (PARTITION BY dataset, context, source_file, split ORDER BY row_id) - 1 AS place
          FROM labelled)
)
"""

STORED_SLICE = f"""
WITH {STORED_ROWS}
SELECT row_number() OVER (ORDER BY dataset, context, shard_id, shard_row) - 1 AS row_index,
       row_id, dataset, context, perturbation, readout, log_dose, time_h, value, split
FROM stored
QUALIFY row_index >= count(*) OVER () // 6 AND row_index < count(*) OVER () // 3
"""

COMPACTED_STORE = f"""
WITH {LABELLED},
appended AS (
    SELECT dataset, context, split, ceil(count(*) / 200000) AS n_shards
    FROM labelled GROUP BY dataset, context, split, source_file, delivery = 1
)
SELECT dataset, context, split, shards_before, ceil(n_rows / 200000)::BIGINT AS shards_after, n_rows AS catalog_rows,
       n_components, n_rows, abs_sum
FROM ({STORE_CONTENTS})
JOIN (SELECT dataset, context, split, sum(n_shards)::BIGINT AS shards_before FROM appended GROUP BY ALL)
    USING (dataset, context, split)
"""

LIVE_STORE = f"""
WITH {LABELLED},
judged AS (
    SELECT *, delivery != 1 OR dataset != 'atlas_p2' OR bool_and(delivery = 1) OVER (PARTITION BY dataset, context)
                  AS survives
    FROM labelled
)
SELECT dataset, context, split, count(*) FILTER (delivery = 1) AS rows_at_stop, count(*) FILTER (survives) AS n_rows,
       n_rows AS catalog_rows, coalesce(sum(abs(value)) FILTER (survives AND isfinite(value)), 0) AS abs_sum
FROM judged GROUP BY dataset, context, split
"""

FETCHED_ROWS = f"""
WITH {STORED_ROWS},
requests(request, piece, wanted_readout) AS (
    VALUES ('perturbation', 'lunupotecan', NULL), ('readout', NULL, 'XUXEQ19'), ('both', 'lunupotecan', 'XUXEQ19')
),
judged AS (
    SELECT *, piece IS NULL OR list_contains(string_split(perturbation, '+'), piece) AS has_piece,
           wanted_readout IS NULL OR readout = wanted_readout AS has_readout
    FROM stored, requests
),
opened AS (
    SELECT request, count(*) AS shards_opened
    FROM (SELECT request FROM judged GROUP BY request, dataset, context, shard_id
          HAVING bool_or(has_piece) AND bool_or(has_readout))
    GROUP BY request
)
SELECT request, dataset, context, shard_id, shard_row, split, perturbation, readout, log_dose, time_h, value,
       shards_opened
FROM judged JOIN opened USING (request) WHERE has_piece AND has_readout
"""
