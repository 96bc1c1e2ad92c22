"""DuckDB SQL equivalents of the splitting jobs that do not use random sampling."""

from respframe.plans.inputs_sql import LABELLED, PAIRS

SAMPLE_ANNOTATIONS = """
SELECT DISTINCT source_file, dataset, context, perturbation,
       CASE WHEN NOT isnan(log_dose) THEN log_dose END AS log_dose,
       CASE WHEN NOT isnan(time_h) THEN time_h END AS time_h
FROM responses
"""

LEAKAGE_FINDINGS = f"""
WITH {PAIRS}
SELECT 'perturbation_not_in_train' AS finding, perturbation AS symbol, count(*) AS n_pairs
FROM pairs GROUP BY perturbation HAVING NOT bool_or(split = 'train')
UNION ALL
SELECT 'context_not_in_train', context, count(*) FROM pairs GROUP BY context HAVING NOT bool_or(split = 'train')
UNION ALL
SELECT 'perturbation_in_val_and_test', perturbation, count(*) FILTER (split <> 'train')
FROM pairs GROUP BY perturbation HAVING bool_or(split = 'val') AND bool_or(split = 'test')
"""

SPLIT_BALANCE = f"""
WITH {PAIRS}
SELECT dataset, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'val') AS n_val,
       count(*) FILTER (split = 'test') AS n_test, count(*) AS n_total,
       round_even(1000 * n_train / n_total, 0) / 1000 AS train_frac,
       round_even(1000 * n_val / n_total, 0) / 1000 AS val_frac,
       round_even(1000 * n_test / n_total, 0) / 1000 AS test_frac
FROM pairs GROUP BY dataset
"""

UNLABELLED_ROWS = f"""
WITH {PAIRS}
SELECT source_file, count(*) AS n_rows, count(*) FILTER (split IS NULL) AS n_lost,
       count(DISTINCT (dataset, context, perturbation)) FILTER (split IS NULL) AS n_lost_pairs
FROM responses LEFT JOIN pairs USING (dataset, context, perturbation)
GROUP BY source_file
"""

TWO_FOLDS = f"""
WITH {LABELLED}
SELECT row_id, context, split, CASE WHEN split = 'val' THEN 'val' ELSE 'train' END AS fold FROM labelled
"""


def context_match_condition(*terms: str) -> str:
    """Build a predicate on `labelled` that matches contexts to any term: exactly if possible, else by substring."""
    return " OR ".join(
        f"CASE WHEN '{term}' IN (SELECT context FROM labelled) THEN context = '{term}' "
        f"ELSE contains(context, '{term}') END"
        for term in terms
    )


THREE_FOLDS = f"""
WITH {LABELLED}
SELECT row_id, context, split, CASE WHEN {context_match_condition("NRV", "LINE_")} THEN split ELSE 'train' END AS fold
FROM labelled
"""

TRANSFER_OVERLAP = f"""
WITH {LABELLED},
pieces AS (SELECT DISTINCT context, split, unnest(string_split(perturbation, '+')) AS piece FROM labelled),
readouts AS (SELECT DISTINCT context, readout FROM labelled),
sets AS (
    SELECT context,
        list_distinct(['Control'] || array(SELECT piece FROM pieces WHERE context <> target.context)) AS others,
        list_distinct(['Control'] || array(SELECT piece FROM pieces WHERE context = target.context)) AS own,
        list_distinct(['Control'] || array(SELECT piece FROM pieces WHERE context = target.context AND split <> 'val'))
            AS own_train,
        list_distinct(['Control'] || array(SELECT piece FROM pieces WHERE context = target.context AND split = 'val'))
            AS own_val,
        array(SELECT DISTINCT readout FROM readouts WHERE context <> target.context) AS other_readouts,
        array(SELECT readout FROM readouts WHERE context = target.context) AS own_readouts
    FROM (SELECT DISTINCT context FROM labelled) AS target
)
SELECT context, len(others) AS n_source, len(own) AS n_target, len(list_intersect(own, others)) AS n_shared,
       len(own_train) AS n_target_train, len(list_intersect(own_train, others)) AS n_shared_train,
       len(own_val) AS n_target_val, len(list_intersect(own_val, others)) AS n_shared_val,
       len(other_readouts) AS n_source_readouts, len(own_readouts) AS n_target_readouts,
       len(list_intersect(own_readouts, other_readouts)) AS n_shared_readouts
FROM sets
"""
