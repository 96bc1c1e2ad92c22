"""Column expressions for semi-structured JSON, based on Spark's VARIANT type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from respframe.functions import ColumnLike

_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'


def parse_json_object(text: ColumnLike) -> Column:
    """Parse `text` as a VARIANT, returning null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an array
    whose second element must be the text's own digest, which trailing content cannot forge. Duplicate keys keep their
    last value. Spark supports this only through a session config, enabled here so that all sessions parse consistently.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    )
    is_valid = F.regexp_like(text, F.lit(r"\A\s*\{")) & (
        F.try_variant_get(wrapped, "$[1]", "string") == F.md5(text)
    )
    return F.when(is_valid, F.try_variant_get(wrapped, "$[0]", "variant"))


def field(document: ColumnLike, path: str, dtype: str = "string") -> Column:
    """Extract the value at a dotted path, or null if absent. Arrays and objects read as strings return JSON text."""
    return F.try_variant_get(document, f"$.{path}", dtype)


def canonical_json(document: ColumnLike) -> Column:
    """Serialize to canonical JSON: recursively sorted keys, no extra whitespace and normalized numbers."""

    def normalize_token(token: Column) -> Column:
        number = token.cast("double")
        is_integral = (number % 1 == 0) & (F.abs(number) < 2**53)
        normalized = F.when(is_integral, number.cast("long").cast("string")).otherwise(
            number.cast("string")
        )
        return F.when(token.rlike(r"\A-?[0-9]+[.eE]"), normalized).otherwise(token)

    tokens = F.regexp_extract_all(F.to_json(document), F.lit(_JSON_TOKEN_PATTERN), 0)
    return F.array_join(F.transform(tokens, normalize_token), "")
