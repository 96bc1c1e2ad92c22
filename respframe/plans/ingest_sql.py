"""DuckDB reference queries for the ingest jobs. Queries for cached contexts omit the random split."""

from respframe.plans.genes_sql import GENE_RENAMES


def _prefixed_perturbation(
    target_col: str, prefix: str, control_label: str = "Control"
) -> str:
    component_expr = f"CASE WHEN piece IN ('Control', '{control_label}') THEN 'Control' ELSE '{prefix}' || piece END"
    return f"array_to_string([{component_expr} FOR piece IN string_split({target_col}, '+')], '+')"


LONG_ROWS = """
SELECT sample_id, pos, dataset, cell_type AS context, compound_id AS perturbation,
       CASE WHEN dose_um > 0 THEN log10(dose_um) ELSE '-inf'::DOUBLE END AS log_dose,
       time_h, gene_symbol AS readout, value
FROM (SELECT *, unnest(logfc) AS value, unnest(range(len(logfc))) AS pos FROM signatures)
JOIN panel_genes USING (panel, pos)
WHERE dataset IS NOT NULL AND cell_type IS NOT NULL AND compound_id IS NOT NULL
  AND dose_um >= 0 AND NOT isnan(dose_um) AND NOT isnan(time_h) AND NOT isnan(value)
"""

SIGNATURE_QUALITY = f"""
WITH kept AS (SELECT sample_id, count(*) AS n FROM ({LONG_ROWS}) GROUP BY ALL)
SELECT source_file, count(*) AS n_samples, count(*) FILTER (compound_id IS NULL) AS n_no_compound,
       coalesce(sum(len(logfc)) FILTER (compound_id IS NOT NULL), 0)::BIGINT AS n_cells,
       (n_cells - coalesce(sum(n), 0))::BIGINT AS n_missing, coalesce(sum(n), 0)::BIGINT AS n_kept
FROM signatures LEFT JOIN kept USING (sample_id)
GROUP BY source_file
"""

_FILTER_RESULTS = r"""
described AS (
    SELECT sig_id, assay, zscores, has_info, cell_line, is_hiq,
           CASE WHEN assay = 'knockout' AND pert_type = 'ctl_untrt' THEN 'Control' ELSE pert_name END AS target,
           CASE WHEN NOT isnan(cc_q75) THEN cc_q75 END AS correlation,
           CASE WHEN NOT isnan(pct_self_rank_q25) THEN pct_self_rank_q25 END AS self_rank,
           CASE WHEN assay = 'compound' THEN regexp_replace(pert_idose, '\s', '', 'g') END AS dose,
           CASE WHEN assay = 'compound' THEN regexp_replace(pert_itime, '\s', '', 'g') END AS duration
    FROM assay_matrix LEFT JOIN (SELECT DISTINCT *, true AS has_info FROM assay_info) USING (sig_id)
),
verdicts AS (
    SELECT *, CASE
        WHEN has_info IS NULL THEN 'no_info'
        WHEN sig_id > min(sig_id) OVER (
            PARTITION BY has_info, assay, target, cell_line, is_hiq, correlation, self_rank, dose, duration
        ) THEN 'duplicate'
        WHEN target IS NULL OR cell_line IS NULL THEN 'unnamed'
        WHEN is_hiq IS DISTINCT FROM 1 THEN 'low_quality'
        WHEN assay = 'compound' AND (dose IS DISTINCT FROM '10uM' OR duration IS DISTINCT FROM '24h')
            THEN 'other_condition'
        WHEN correlation >= 0.2 AND self_rank <= 0.05 THEN 'kept'
        ELSE 'weak_replicates' END AS verdict
    FROM described
),
good AS (SELECT * FROM verdicts WHERE verdict IN ('kept', 'weak_replicates'))
"""

ASSAY_FILTER_RESULTS = (
    f"WITH {_FILTER_RESULTS} SELECT sig_id, assay, verdict FROM verdicts"
)

ASSAY_CONTEXTS = rf"""
WITH {_FILTER_RESULTS}
SELECT assay, cell_line, count(*) AS n_signatures, count(*) >= 50 AS registered,
       'CellLine_' || cell_line || '_Bead-RNA-seq_' || assay AS context_id,
       translate(context_id, ' ''[]<>:"/\|?*-', '') || '-mean_aggregation' AS folder
FROM good GROUP BY assay, cell_line
"""


def _assay_means(assay: str, perturbation_expr: str) -> str:
    return f"""
WITH {_FILTER_RESULTS},
per_position AS (
    SELECT cell_line AS context, perturbation, pos, avg(z::DOUBLE) FILTER (NOT isnan(z)) AS mean
    FROM (SELECT cell_line, {perturbation_expr} AS perturbation, unnest(zscores) AS z, unnest(range(len(zscores))) AS pos
          FROM good WHERE assay = '{assay}')
    GROUP BY ALL
)
SELECT context, perturbation, 'Transcriptome_' || gene_symbol AS readout, avg(mean) FILTER (NOT isnan(mean)) AS value
FROM per_position JOIN panel_genes USING (pos)
WHERE panel = 'assay' AND feature_space = 'landmark'
GROUP BY ALL
"""


COMPOUND_MEANS = _assay_means("compound", "target || '-10uM'")
KNOCKOUT_MEANS = _assay_means(
    "knockout", _prefixed_perturbation("target", "CRISPR-KO_")
)

_CELL_SCORES = f"""
scores AS (
    SELECT cell_id, pos, cell_line AS context, gene, {_prefixed_perturbation("gene", "CRISPRi_", "non-targeting")} AS perturbation,
           gene_symbol, 'Transcriptome_' || gene_symbol AS readout, CASE WHEN isfinite(z) THEN z ELSE 0 END AS value
    FROM (SELECT cell_id, cell_line, gene, unnest(zscores) AS z, unnest(range(len(zscores))) AS pos FROM cells)
    JOIN panel_genes USING (pos)
    WHERE panel = 'screen' AND gene IS NOT NULL
)
"""

CELL_ROWS = f"WITH {_CELL_SCORES} SELECT cell_id, pos, context, perturbation, readout, value FROM scores"

CELL_MEANS = f"""
WITH {_CELL_SCORES}
SELECT context, perturbation, readout, avg(mean) AS value
FROM (SELECT context, perturbation, readout, pos, avg(value::DOUBLE) AS mean FROM scores GROUP BY ALL)
GROUP BY ALL
"""

CELL_MEDIANS = f"""
WITH {_CELL_SCORES}
SELECT context, perturbation, readout, median(middle) AS value, max(n) AS n_cells
FROM (SELECT context, perturbation, readout, pos, median(value::DOUBLE) AS middle, count(*) AS n
      FROM scores GROUP BY ALL)
GROUP BY ALL
"""

RENAMED_CELL_MEANS = f"""
WITH {_CELL_SCORES}, renames AS ({GENE_RENAMES})
SELECT cell_line, target, readout, max(n) AS n_cells, avg(mean) AS value
FROM (SELECT context AS cell_line, coalesce(targets.rename_to, gene) AS target,
             coalesce(genes.rename_to, gene_symbol) AS readout, pos, avg(value::DOUBLE) AS mean, count(*) AS n
      FROM scores
      LEFT JOIN renames AS targets ON targets.symbol = gene
      LEFT JOIN renames AS genes ON genes.symbol = gene_symbol
      GROUP BY ALL)
GROUP BY ALL
"""

_GROWTH_MEASURES = " UNION ALL ".join(
    f"""SELECT guide_pair, '{cell_line}' AS context, 'Viability_{method}' AS readout,
               ({cell_line}_{method}_r1::DOUBLE + {cell_line}_{method}_r2::DOUBLE) / 2 AS mean FROM growth_screen"""
    for cell_line in ("tovx", "braq7")
    for method in ("barcode", "guide", "triple")
)

GROWTH_VIABILITY = f"""
WITH guides AS (
    SELECT split_part(body, chr(9), 1) AS guide, arg_max(split_part(body, chr(9), 2), line_no) AS listed,
           CASE WHEN listed = 'NEGATIVE' THEN 'Control' ELSE listed END AS gene
    FROM annotation_lines WHERE file_name = 'guides.tsv' AND line_no > 1 GROUP BY 1
),
measures AS (SELECT *, CASE WHEN isfinite(mean) THEN mean END AS measure FROM ({_GROWTH_MEASURES})),
standardised AS (
    SELECT context, readout, split_part(guide_pair, '++', 1) AS first_guide,
           split_part(guide_pair, '++', 2) AS second_guide,
           (measure - avg(measure) OVER screen) / nullif(stddev_pop(measure) OVER screen, 0) AS z
    FROM measures WINDOW screen AS (PARTITION BY context, readout)
),
named AS (
    SELECT context, readout, z, coalesce(a.gene, first_guide) || '+' || coalesce(b.gene, second_guide) AS genes,
           CASE WHEN genes = 'Control+Control' THEN 'Control' ELSE genes END AS target
    FROM standardised LEFT JOIN guides AS a ON a.guide = first_guide LEFT JOIN guides AS b ON b.guide = second_guide
)
SELECT context, {_prefixed_perturbation("target", "CRISPRi_")} AS perturbation, readout, avg(z) AS value FROM named GROUP BY 1, 2, 3
"""

_NORMALIZED = """
totals AS (SELECT *, coalesce(list_sum([entry.n FOR entry IN counts]), 0)::DOUBLE AS total FROM cells),
targets AS (SELECT cell_line, median(total) FILTER (total > 0) AS target, count(*) AS n_cells FROM totals GROUP BY ALL),
normalized AS (
    SELECT cell_id, cell_line, gene, entry.pos::BIGINT AS pos, entry.n * target / total AS scaled,
           ln(1 + scaled) AS log_value
    FROM (SELECT cell_id, cell_line, gene, total, unnest(counts) AS entry FROM totals) JOIN targets USING (cell_line)
)
"""

NORMALIZED_COUNTS = (
    f"WITH {_NORMALIZED} SELECT cell_id, pos, scaled, log_value FROM normalized"
)

_VARIABILITY = f"""
{_NORMALIZED},
sums AS (SELECT cell_line, pos, sum(scaled) AS total, sum(scaled ^ 2) AS squares FROM normalized GROUP BY ALL),
moments AS (
    SELECT cell_line, pos, gene_symbol, coalesce(total, 0) / n_cells AS mean, ln(1 + mean) AS log_mean,
           (squares - n_cells * mean ^ 2) / nullif(n_cells - 1, 0) AS variance,
           CASE WHEN mean > 0 AND variance > 0 THEN variance / mean END AS dispersion
    FROM (SELECT *, 'genome' AS panel FROM targets) JOIN panel_genes USING (panel) LEFT JOIN sums USING (cell_line, pos)
),
binned AS (
    SELECT *, greatest(1, ceil(20 * ((log_mean - min(log_mean) OVER line)
                                     / nullif(max(log_mean) OVER line - min(log_mean) OVER line, 0))))::BIGINT AS bin
    FROM moments WINDOW line AS (PARTITION BY cell_line)
),
scored AS (
    SELECT *, CASE WHEN dispersion IS NULL THEN NULL
                   WHEN count(dispersion) OVER peers = 1 THEN 1
                   WHEN stddev_samp(ln(dispersion)) OVER peers >= 1e-9
                   THEN (ln(dispersion) - avg(ln(dispersion)) OVER peers) / stddev_samp(ln(dispersion)) OVER peers
              END AS score
    FROM binned WINDOW peers AS (PARTITION BY cell_line, bin)
),
variability AS (
    SELECT *, score IS NOT NULL
              AND rank() OVER (PARTITION BY cell_line ORDER BY round(score, 6) DESC NULLS LAST) <= 5000 AS selected
    FROM scored
)
"""

READOUT_VARIABILITY = f"""
WITH {_VARIABILITY} SELECT cell_line, pos, log_mean, dispersion, bin, score, selected FROM variability
"""

MEAN_LOG_EXPRESSION = f"""
WITH {_VARIABILITY},
named AS (
    SELECT cell_id, cell_line, {_prefixed_perturbation("gene", "CRISPRi_", "non-targeting")} AS perturbation
    FROM cells WHERE gene IS NOT NULL
),
per_position AS (
    SELECT cell_line, perturbation, gene_symbol, pos, avg(coalesce(log_value, 0)) AS mean
    FROM named JOIN variability USING (cell_line) LEFT JOIN normalized USING (cell_id, cell_line, pos)
    WHERE selected GROUP BY ALL
)
SELECT cell_line AS context, perturbation, 'Transcriptome_' || gene_symbol AS readout, avg(mean) AS value
FROM per_position GROUP BY ALL
"""
