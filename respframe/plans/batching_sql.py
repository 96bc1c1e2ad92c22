"""DuckDB SQL equivalents of the batching jobs that do not use randomness."""

from respframe.plans.inputs_sql import LABELLED, vocabulary_of

SEQUENTIAL_BATCHES = f"""
WITH {LABELLED}
SELECT row_id, place // 5000 AS batch_no, place % 5000 AS slot
FROM (SELECT row_id, row_number() OVER (ORDER BY dataset, context, row_id) - 1 AS place
      FROM labelled WHERE split = 'train')
"""

RAGGED_BATCHES = f"""
WITH {vocabulary_of("responses")},
batched AS (
    SELECT row_id, string_split(perturbation, '+') AS pieces,
           (row_number() OVER (ORDER BY row_id) - 1) // 5000 AS batch_no
    FROM responses
),
flat AS (
    SELECT batch_no, piece_no, code, row_number() OVER (PARTITION BY batch_no ORDER BY row_id, piece_no) - 1 AS place
    FROM (SELECT batch_no, row_id, unnest(pieces) AS symbol, unnest(range(len(pieces))) AS piece_no FROM batched)
    JOIN vocabulary USING (symbol) WHERE kind = 'perturbation'
)
SELECT batch_no, count(*) FILTER (piece_no = 0) AS n_rows, list(code ORDER BY place) AS flat_codes,
       list(place ORDER BY place) FILTER (piece_no = 0) AS offsets
FROM flat GROUP BY batch_no
"""
