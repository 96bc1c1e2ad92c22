"""Column expressions for perturbation, readout, context and folder names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from respframe.functions import ColumnLike, column
from respframe.schema import CONTROL

# Characters removed from a context's folder name.
_UNSAFE_FOLDER_CHARS_PATTERN = r"""[ '\[\]<>:"/\\|?*-]"""
_MAX_FOLDER_LABEL_CHARS = 100


def components(perturbation: ColumnLike) -> Column:
    """Split a combined perturbation such as 'A+B' into components, keeping empty and duplicate ones."""
    return F.split(perturbation, r"\+")


def with_prefix(symbol: ColumnLike, prefix: Column | str) -> Column:
    """Prepend `prefix` to every symbol except the control."""
    symbol = column(symbol)
    return F.when(symbol == CONTROL, symbol).otherwise(F.concat(F.lit(prefix), symbol))


def normalize_control(symbol: ColumnLike, control_name: str) -> Column:
    """Replace a study-specific name for untreated samples with the standard control symbol."""
    return F.when(column(symbol) == control_name, CONTROL).otherwise(column(symbol))


def typed_perturbation(
    target: ColumnLike, technique: Column | str, control_name: str = CONTROL
) -> Column:
    """Name each component after its technique: 'A+B' under 'CRISPRi' is 'CRISPRi_A+CRISPRi_B'."""
    prefix = F.concat(F.lit(technique), F.lit("_"))
    prefixed = F.transform(
        components(target),
        lambda part: with_prefix(normalize_control(part, control_name), prefix),
    )
    return F.array_join(prefixed, "+")


def typed_readout(
    target: ColumnLike, readout_type: Column | str = "Transcriptome"
) -> Column:
    return F.concat(F.lit(readout_type), F.lit("_"), target)


def is_informative(symbol: ColumnLike) -> Column:
    """Return true for gene perturbations and named compounds, false for the control and catalog IDs like 'ZQ-K385'."""
    symbol = column(symbol)
    return symbol.contains("CRISPR") | symbol.rlike(r"(?s)\A(?=[A-Za-z])[^A-Z]*.\z")


def perturbation_type(symbol: ColumnLike) -> Column:
    symbol = column(symbol)
    return (
        F.when(symbol.contains(CONTROL), CONTROL)
        .when(symbol.contains("CRISPR"), "CRISPR-KO")
        .otherwise("Compound")
    )


def remove_whitespace(text: ColumnLike) -> Column:
    return F.regexp_replace(text, r"(?U)\s", "")


def cache_label(registered_id: ColumnLike, preprocessing: str) -> Column:
    """Build the human-readable cache folder label for a context and preprocessing method."""
    return F.concat(
        F.regexp_replace(registered_id, _UNSAFE_FOLDER_CHARS_PATTERN, ""),
        F.lit(f"-{preprocessing}"),
    )


def folder_name(*keys: ColumnLike, label: Column | None = None) -> Column:
    """Build a short ASCII folder name from the sanitized keys (or `label`) and a digest of the original values.

    The digest prevents collisions between names that differ only in case, in unsafe characters or past the length limit.
    """
    label = F.concat_ws("_", *keys) if label is None else label
    sanitized = F.substring(
        F.regexp_replace(label, r"[^A-Za-z0-9._-]", "_"), 1, _MAX_FOLDER_LABEL_CHARS
    )
    digest = F.substring(F.sha2(F.to_json(F.array(label, *keys)), 256), 1, 12)
    return F.concat_ws("-", sanitized, digest)
