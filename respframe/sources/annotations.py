"""Gene annotations: nomenclature for mapping outdated gene names to current symbols, and pathway gene sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe.files import read_or_build_csv
from respframe.reporting import log_metrics

NOMENCLATURE_FILE = "nomenclature.tsv"
PATHWAY_FILE = "pathways.gmt"
PROTEIN_CODING = "gene with protein product"

RENAME_SCHEMA = (
    "symbol string, rename_to string, is_ambiguous boolean, is_protein_coding boolean"
)
STABLE_ID_SCHEMA = "stable_id string, rename_to string, is_ambiguous boolean"

# Match types between a name and a gene, highest priority first.
_CURRENT, _PREVIOUS, _ALIAS = range(3)


def parse_tsv(lines_df: DataFrame, file_name: str, columns: Sequence[str]) -> DataFrame:
    """Parse a TSV file with a header into `line_no` and the requested columns. Empty fields become null."""
    lines_df = lines_df.where(F.col("file_name") == file_name)
    header = lines_df.where(F.col("line_no") == 1).select("body").first()
    header_columns = header.body.rstrip().split("\t") if header else []
    if missing := [name for name in columns if name not in header_columns]:
        raise ValueError(f"{file_name} lacks the columns {missing}")
    fields_df = lines_df.where(F.col("line_no") > 1).select(
        "line_no", F.split("body", "\t").alias("fields")
    )
    column_exprs = [
        F.nullif(F.get("fields", header_columns.index(name)), F.lit("")).alias(name)
        for name in columns
    ]
    return fields_df.select("line_no", *column_exprs)


def build_rename_map(annotation_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Map every current, previous and alias gene name to a current symbol.

    Conflicts are resolved by match type (current, then previous, then alias), then by file order. A non-current name
    is ambiguous if its best match type has several candidates. The uppercase form of a mixed-case symbol is added as
    a lowest-priority alias. Collisions between these forms and current symbols are logged, and raise ValueError if
    `strict` is set.
    """
    columns = ["symbol", "locus_type", "alias_symbol", "prev_symbol"]
    genes_df = parse_tsv(annotation_lines, NOMENCLATURE_FILE, columns).where(
        F.col("symbol").isNotNull()
    )
    uppercase_symbol = F.when(F.col("symbol").rlike("[a-z]"), F.upper("symbol"))
    _check_uppercase_collisions(genes_df, uppercase_symbol, strict)

    def build_candidates(kind: int, names: Column, is_derived: bool = False) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.lit(is_derived).alias("is_derived"),
            names.alias("names"),
        )

    candidates = F.array(
        build_candidates(_CURRENT, F.array("symbol")),
        build_candidates(_PREVIOUS, F.split("prev_symbol", r"\|")),
        build_candidates(_ALIAS, F.split("alias_symbol", r"\|")),
        build_candidates(_ALIAS, F.array(uppercase_symbol), is_derived=True),
    )
    candidates_df = (
        genes_df.select("*", F.inline(candidates))
        .withColumn("name", F.explode("names"))
        .where(F.col("name") != "")
    )
    resolved_df = candidates_df.groupBy("name").agg(
        F.min(F.struct("kind", "is_derived", "line_no", "symbol", "locus_type")).alias(
            "owner"
        ),
        F.array(
            [
                F.count_if(F.col("kind") == kind)
                for kind in (_CURRENT, _PREVIOUS, _ALIAS)
            ]
        ).alias("n_claims"),
    )
    return resolved_df.select(
        F.col("name").alias("symbol"),
        F.col("owner.symbol").alias("rename_to"),
        (
            (F.col("owner.kind") != _CURRENT) & (F.get("n_claims", "owner.kind") > 1)
        ).alias("is_ambiguous"),
        F.col("owner.locus_type").eqNullSafe(PROTEIN_CODING).alias("is_protein_coding"),
    )


def build_symbol_mapping(annotation_lines: DataFrame) -> DataFrame:
    """Return the rename map as the (old, new) table expected by `Matrix.renamed` and `Embedding.renamed`."""
    return build_rename_map(annotation_lines).select("symbol", "rename_to")


def build_stable_id_map(annotation_lines: DataFrame) -> DataFrame:
    """Map each stable gene ID to its first listed symbol, and flag IDs shared by multiple genes."""
    genes_df = parse_tsv(annotation_lines, NOMENCLATURE_FILE, ["symbol", "stable_id"])
    return (
        genes_df.where(F.col("stable_id").isNotNull())
        .groupBy("stable_id")
        .agg(
            F.min_by("symbol", "line_no").alias("rename_to"),
            (F.count("*") > 1).alias("is_ambiguous"),
        )
    )


def cached_rename_map(annotation_lines: DataFrame, cache_dir: str) -> DataFrame:
    """Return the result of `build_rename_map`, cached as CSV in `cache_dir`."""
    spark = annotation_lines.sparkSession
    path = f"{cache_dir}/gene_rename_map.csv"
    return read_or_build_csv(
        spark, path, RENAME_SCHEMA, lambda: build_rename_map(annotation_lines)
    )


def cached_stable_ids(annotation_lines: DataFrame, cache_dir: str) -> DataFrame:
    """Return the result of `build_stable_id_map`, cached as CSV in `cache_dir`."""
    spark = annotation_lines.sparkSession
    path = f"{cache_dir}/stable_id_map.csv"
    return read_or_build_csv(
        spark, path, STABLE_ID_SCHEMA, lambda: build_stable_id_map(annotation_lines)
    )


def gene_sets(annotation_lines: DataFrame, file_name: str = PATHWAY_FILE) -> DataFrame:
    """Parse a GMT file into `gene_set`, `genes` and `first_line`. Duplicate sets use the genes from their last line."""
    trimmed_line = F.regexp_replace("body", r"(?U)\s+\z", "")
    lines_df = annotation_lines.where(
        (F.col("file_name") == file_name) & (trimmed_line != "")
    )
    fields_df = lines_df.select("line_no", F.split(trimmed_line, "\t").alias("fields"))
    genes = F.array_remove(F.slice("fields", 3, F.size("fields")), "")
    return fields_df.groupBy(F.col("fields")[0].alias("gene_set")).agg(
        F.max_by(genes, "line_no").alias("genes"), F.min("line_no").alias("first_line")
    )


def _check_uppercase_collisions(
    genes_df: DataFrame, uppercase_symbol: Column, strict: bool
) -> None:
    n_collisions = (
        genes_df.select(uppercase_symbol.alias("symbol"))
        .join(genes_df, "symbol", "left_semi")
        .count()
    )
    log_metrics(
        "Mixed-case gene symbols", {"upper_cased_form_is_current": n_collisions}
    )
    if strict and n_collisions:
        raise ValueError(
            f"{n_collisions} upper-cased gene symbols are current symbols of other genes"
        )
