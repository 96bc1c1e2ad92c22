"""DuckDB reference queries for the encoding jobs."""

from respframe.plans.inputs_sql import (
    IS_INFORMATIVE,
    LABELLED,
    to_finite,
    vocabulary_of,
)

VOCABULARY = f"WITH {vocabulary_of('responses')} SELECT * FROM vocabulary"

_TRAINING = f"{LABELLED}, train AS (SELECT * FROM labelled WHERE split = 'train'), {vocabulary_of('train')}"

TRAINING_VOCABULARY = f"WITH {_TRAINING} SELECT * FROM vocabulary"

_COMPONENTS = """
pieces AS (
    SELECT perturbation, unnest(parts) AS symbol, unnest(range(len(parts))) AS piece_no
    FROM (SELECT DISTINCT perturbation, string_split(perturbation, '+') AS parts FROM responses)
)
"""

ENCODED_ROWS = f"""
WITH {_TRAINING}, {_COMPONENTS},
bags AS (
    SELECT perturbation, list(coalesce(code, 0) ORDER BY piece_no) AS perturbation_codes
    FROM pieces LEFT JOIN (FROM vocabulary WHERE kind = 'perturbation') USING (symbol) GROUP BY perturbation
)
SELECT row_id, split, datasets.code AS dataset_code, contexts.code AS context_code, perturbation_codes,
       readouts.code AS readout_code, ({to_finite("log_dose", 5)})::FLOAT AS log_dose,
       ({to_finite("time_h")})::FLOAT AS time_h, ({to_finite("value")})::FLOAT AS value
FROM labelled JOIN bags USING (perturbation)
JOIN vocabulary AS datasets ON datasets.kind = 'dataset' AND datasets.symbol = dataset
JOIN vocabulary AS contexts ON contexts.kind = 'context' AND contexts.symbol = context
JOIN vocabulary AS readouts ON readouts.kind = 'readout' AND readouts.symbol = readout
"""

_KNOWN_SYMBOLS = "known AS (SELECT layer AS kind, symbol FROM model_weights WHERE model = 'net_a' AND trial = 13)"

DECODED_ROWS = f"""
WITH {_KNOWN_SYMBOLS}, {_COMPONENTS},
seen AS (
    SELECT perturbation,
           string_agg(CASE WHEN kind IS NULL THEN 'Control' ELSE symbol END, '+' ORDER BY piece_no) AS decoded
    FROM pieces LEFT JOIN (FROM known WHERE kind = 'perturbation') USING (symbol) GROUP BY perturbation
)
SELECT row_id, dataset, context, decoded AS perturbation, readout, decoded = seen.perturbation AS lossless
FROM responses JOIN seen USING (perturbation)
WHERE dataset IN (SELECT symbol FROM known WHERE kind = 'dataset')
  AND context IN (SELECT symbol FROM known WHERE kind = 'context')
  AND readout IN (SELECT symbol FROM known WHERE kind = 'readout')
"""

UNKNOWN_SYMBOLS = f"""
WITH {_KNOWN_SYMBOLS},
used AS (
    SELECT 'dataset' AS kind, dataset AS symbol FROM responses
    UNION ALL SELECT 'context', context FROM responses
    UNION ALL SELECT 'readout', readout FROM responses
    UNION ALL SELECT 'perturbation', unnest(list_distinct(string_split(perturbation, '+'))) FROM responses
)
SELECT kind, symbol, count(*) AS n_rows FROM used ANTI JOIN known USING (kind, symbol) GROUP BY ALL
"""

VOCABULARY_DIFFERENCES = """
WITH layers AS (
    SELECT model, trial, layer, list(symbol) AS symbols, list(row_no || ' ' || symbol) AS coded FROM model_weights
    WHERE layer IN ('dataset', 'context', 'perturbation', 'readout') GROUP BY ALL
),
lowest AS (FROM layers QUALIFY trial = min(trial) OVER (PARTITION BY model)),
compared AS (
    SELECT model, layers.trial, layer, len(layers.symbols) AS n_symbols, len(lowest.symbols) AS n_first,
           len(list_intersect(layers.symbols, lowest.symbols)) AS n_shared,
           len(list_intersect(layers.coded, lowest.coded)) AS n_alike
    FROM layers JOIN lowest USING (model, layer)
)
SELECT model, trial, layer, n_symbols, n_first - n_shared AS n_missing, n_symbols - n_shared AS n_extra,
       n_shared - n_alike AS n_recoded, n_missing + n_extra + n_recoded = 0 AS is_equal
FROM compared
"""

SYMBOL_INFO = f"""
WITH {vocabulary_of("responses")}
SELECT kind, symbol,
       CASE WHEN kind = 'context' THEN NULL WHEN kind = 'readout' THEN 'Transcriptome'
            WHEN contains(symbol, 'Control') THEN 'Control' WHEN contains(symbol, 'CRISPR') THEN 'CRISPR-KO'
            ELSE 'Compound' END AS symbol_type,
       kind <> 'perturbation' OR {IS_INFORMATIVE} AS informative
FROM vocabulary WHERE kind <> 'dataset'
"""

EXACT_SYMBOL_COUNTS = """
SELECT CASE WHEN grouping(dataset) = 1 THEN 'all' ELSE 'dataset' END AS scope, coalesce(dataset, '') AS dataset,
       count(*) AS n_rows, len(list_distinct(flatten(list(DISTINCT string_split(perturbation, '+'))))) AS n_components,
       count(DISTINCT (dataset, context, perturbation)) AS n_pairs, count(DISTINCT readout) AS n_readouts
FROM responses GROUP BY ROLLUP (responses.dataset)
"""
