"""Map a dataset's symbols to integer codes, and use the mapping to encode and decode rows."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.functions.numbers import finite_model_input
from respframe.functions.symbols import components
from respframe.functions.vectors import collect_ordered
from respframe.operators.joins import join_lookup, union_all
from respframe.operators.ordering import with_sorted_position
from respframe.reporting import log_metrics
from respframe.schema import CONTROL, COVARIATES, STRICT_KINDS, SYMBOL_KINDS
from respframe.session import materialize, scratch_folder, create_local_dataframe

CONTROL_CODE = 0
CODE_COLUMNS = ("dataset_code", "context_code", "perturbation_codes", "readout_code")
VOCABULARY_SCHEMA = "kind string, symbol string, code long"


def symbol_counts(rows: DataFrame, kinds: Iterable[str] = SYMBOL_KINDS) -> DataFrame:
    """Count rows (`n_rows`) per kind and symbol. Perturbations are counted by component, at most once per row."""
    # Aggregate by full name first so that only distinct names are split into components.
    name_counts = (
        rows.unpivot([], list(kinds), "kind", "text")
        .groupBy("kind", "text")
        .agg(F.count("*").alias("n_rows"))
    )
    symbols = F.when(
        F.col("kind") == "perturbation", F.array_distinct(components("text"))
    ).otherwise(F.array("text"))
    return (
        name_counts.withColumn("symbol", F.explode(symbols))
        .groupBy("kind", "symbol")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def row_counts(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.count("*").alias("n_rows"))


class Census(NamedTuple):
    """Precomputed row counts (`n_rows`) used to build a vocabulary and encode rows.

    `names` holds counts per full perturbation name, and `triples` holds counts per (dataset, context, readout).
    """

    names: DataFrame
    triples: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, *by: str) -> "Census":
        """Compute both tables in a single pre-aggregated pass, with `by` as additional grouping columns."""
        grouped = rows.groupingSets(
            [[*by, "perturbation"], [*by, *STRICT_KINDS]], *by, *SYMBOL_KINDS
        )
        counts = materialize(
            grouped.agg(
                F.count("*").alias("n_rows"), F.grouping("readout").alias("is_name")
            )
        )
        return cls(
            counts.where("is_name = 1").drop(*STRICT_KINDS),
            counts.where("is_name = 0").drop("perturbation"),
        )

    def where(self, condition: Column) -> "Census":
        return Census(self.names.where(condition), self.triples.where(condition))


def with_control(symbols: DataFrame) -> DataFrame:
    """Add the control perturbation to a table of distinct (kind, symbol) rows if it is missing."""
    control = symbols.sparkSession.range(1, numPartitions=1).select(
        F.lit("perturbation"), F.lit(CONTROL)
    )
    return symbols.select("kind", "symbol").where(~_is_control()).union(control)


def explode_perturbation_components(perturbations: DataFrame) -> DataFrame:
    """Explode distinct perturbations into one row per component, with its position (`piece_no`) and `symbol`."""
    return perturbations.select(
        "*", F.posexplode(components("perturbation")).alias("piece_no", "symbol")
    )


def is_encoded(rows: DataFrame) -> bool:
    return set(CODE_COLUMNS) <= set(rows.columns)


def report_unknown_rows(n_rows: int, strict: bool) -> None:
    """Tell how many rows have a dataset, context or readout outside a vocabulary. In strict mode any is an error."""
    log_metrics(
        "Rows with an unknown dataset, context or readout", {"left_out": n_rows}
    )
    if strict and n_rows:
        raise ValueError(
            f"{n_rows} rows have a dataset, context or readout outside the vocabulary"
        )


@dataclass(frozen=True)
class Vocabulary:
    """A (kind, symbol, code) lookup table for datasets, contexts, perturbation components and readouts.

    Perturbation cardinality grows with the data, so the table is always joined rather than collected to the driver.
    """

    table: DataFrame

    @classmethod
    def from_rows(cls, *tables: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the symbol columns of one or more tables. The tables must not share symbol columns."""
        counts = (
            symbol_counts(df, [kind for kind in SYMBOL_KINDS if kind in df.columns])
            for df in tables
        )
        return cls._number(union_all(counts))

    @classmethod
    def from_catalog(cls, catalog: DataFrame) -> "Vocabulary":
        """Build a vocabulary from catalog metadata without reading any shards."""
        datasets = (
            F.col("datasets") if "datasets" in catalog.columns else F.array("dataset")
        )
        symbol_arrays = catalog.select(
            datasets, F.array("context"), "perturbations", "readouts"
        ).toDF(*SYMBOL_KINDS)
        unpivoted = symbol_arrays.unpivot([], list(SYMBOL_KINDS), "kind", "symbols")
        return cls._number(
            unpivoted.select("kind", F.explode("symbols").alias("symbol")).distinct()
        )

    @classmethod
    def from_symbols(
        cls, spark: SparkSession, **symbols: Iterable[str]
    ) -> "Vocabulary":
        """Build a vocabulary from explicit symbol lists, such as `context=['A', 'B'], readout=['R']`."""
        if unknown := set(symbols) - set(SYMBOL_KINDS):
            raise ValueError(
                f"unknown kinds {sorted(unknown)}; choose from {SYMBOL_KINDS}"
            )
        records = [
            {"kind": kind, "symbol": symbol}
            for kind, names in symbols.items()
            for symbol in names
        ]
        return cls._number(
            create_local_dataframe(spark, records, "kind string, symbol string")
        ).verify()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        return cls(
            spark.read.schema(VOCABULARY_SCHEMA).parquet(files.escape_glob(path))
        )

    @classmethod
    def _number(cls, symbols: DataFrame) -> "Vocabulary":
        indexed = with_sorted_position(
            with_control(symbols), "code", [~_is_control(), "symbol"], within=["kind"]
        )
        return cls(materialize(indexed))

    def save(self, path: str) -> None:
        files.replace_table(self.table, path)

    def verify(self) -> "Vocabulary":
        """Raise ValueError if any kind contains duplicate symbols."""
        duplicate = (
            self.table.groupBy("kind", "symbol")
            .count()
            .where(F.col("count") > 1)
            .first()
        )
        if duplicate:
            raise ValueError(
                f"the {duplicate.kind} vocabulary holds {duplicate.symbol!r} more than once"
            )
        return self

    def sizes(self) -> dict[str, int]:
        counts = [
            F.count_if(F.col("kind") == kind).alias(kind) for kind in SYMBOL_KINDS
        ]
        return self.table.agg(*counts).first().asDict()

    def equals(self, other: "Vocabulary") -> bool:
        combined = self.table.unionByName(other.table)
        return (
            combined.groupBy("kind", "symbol", "code")
            .count()
            .where(F.col("count") != 2)
            .isEmpty()
        )

    def of(self, kind: str) -> DataFrame:
        """Return the (symbol, code) rows for `kind`."""
        return self.table.where(F.col("kind") == kind).select("symbol", "code")

    def unknown_symbols(self, rows: DataFrame) -> DataFrame:
        """Return the out-of-vocabulary symbols in `rows` with their row counts."""
        return symbol_counts(rows).join(self.table, ["kind", "symbol"], "left_anti")

    def with_unknown_kind(self, rows: DataFrame) -> DataFrame:
        """Add `unknown_kind`: the first of 'dataset', 'context' and 'readout' that is out of vocabulary, else null."""
        unknown_kind = F.coalesce(
            *[F.when(F.col(f"{kind}_code").isNull(), kind) for kind in STRICT_KINDS]
        )
        return self._with_single_codes(rows).select(
            *rows.columns, unknown_kind.alias("unknown_kind")
        )

    def unknown_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows excluded from encoding and scoring, with their `unknown_kind`."""
        return self.with_unknown_kind(rows).where(F.col("unknown_kind").isNotNull())

    def count_unknown(self, triples: DataFrame) -> int:
        """Count out-of-vocabulary rows from precomputed counts (`n_rows`) per dataset, context and readout."""
        return self.unknown_rows(triples).agg(F.sum("n_rows")).first()[0] or 0

    def with_code(self, rows: DataFrame, kind: str) -> DataFrame:
        """Add the code of each row's dataset, context or readout. An unknown one raises ValueError."""
        codes = self._single_codes[kind]
        if (
            unknown := rows.select(kind)
            .distinct()
            .join(codes, kind, "left_anti")
            .first()
        ):
            raise ValueError(f"the {kind} {unknown[0]!r} is outside the vocabulary")
        return join_lookup(rows, codes, kind).select(*rows.columns, f"{kind}_code")

    def perturbation_codes(self, perturbations: DataFrame) -> DataFrame:
        """Add `perturbation_codes` to rows with distinct `perturbation`. Unknown components map to the control code."""
        exploded = join_lookup(
            explode_perturbation_components(perturbations),
            self.of("perturbation"),
            "symbol",
        )
        codes = collect_ordered(F.coalesce("code", F.lit(CONTROL_CODE)), "piece_no")
        return exploded.groupBy(perturbations.columns).agg(
            codes.alias("perturbation_codes")
        )

    def encode(
        self, rows: DataFrame, strict: bool = False, census: Census | None = None
    ) -> DataFrame:
        """Replace the four symbol columns with codes. Already encoded input is returned unchanged.

        Rows with an unknown dataset, context or readout are dropped and their count is logged; with `strict`, they
        raise ValueError. Passing precomputed counts as `census` avoids an extra scan.
        """
        if is_encoded(rows):
            return rows
        perturbations, triples = census or Census.of(rows)
        report_unknown_rows(self.count_unknown(triples), strict)
        code_lookup = materialize(
            self.perturbation_codes(perturbations.select("perturbation").distinct())
        )
        passthrough_cols = [name for name in rows.columns if name not in SYMBOL_KINDS]
        valid_df = self._with_single_codes(rows).where(_is_known())
        return join_lookup(valid_df, code_lookup, "perturbation").select(
            *passthrough_cols, *CODE_COLUMNS
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace codes by symbols again. A code outside the vocabulary fails the job."""
        code_arrays = rows.select("perturbation_codes").distinct()
        exploded = code_arrays.select(
            "*", F.posexplode("perturbation_codes").alias("piece_no", "code")
        )
        symbols = collect_ordered(
            _symbol_or_error("symbol", "code", "perturbation"), "piece_no"
        )
        name_lookup = join_lookup(exploded, self.of("perturbation"), "code").groupBy(
            "perturbation_codes"
        )
        name_lookup = materialize(
            name_lookup.agg(F.array_join(symbols, "+").alias("perturbation"))
        )

        decoded = join_lookup(rows, name_lookup, "perturbation_codes")
        for kind in STRICT_KINDS:
            decoded = join_lookup(decoded, self._single_codes[kind], f"{kind}_code")
        decoded = decoded.withColumns(
            {
                kind: _symbol_or_error(kind, f"{kind}_code", kind)
                for kind in STRICT_KINDS
            }
        )
        return decoded.select(
            *[name for name in rows.columns if name not in CODE_COLUMNS], *SYMBOL_KINDS
        )

    @cached_property
    def _single_codes(self) -> dict[str, DataFrame]:
        """The small lookup tables, materialized separately from perturbations so Spark can estimate their size."""
        path = scratch_folder(self.table.sparkSession, "codes", lasting=True)
        small_vocab = Vocabulary(
            materialize(self.table.where(F.col("kind").isin(*STRICT_KINDS)), path)
        )
        return {
            kind: small_vocab.of(kind).toDF(kind, f"{kind}_code")
            for kind in STRICT_KINDS
        }

    def _with_single_codes(self, rows: DataFrame) -> DataFrame:
        for kind in STRICT_KINDS:
            rows = join_lookup(rows, self._single_codes[kind], kind)
        return rows


def finite_inputs(rows: DataFrame, dtype: str = "float") -> DataFrame:
    """Convert dose, time and value to finite numbers of type `dtype` for use as model inputs."""
    return rows.withColumns(
        {
            name: finite_model_input(name, dtype)
            for name in (*COVARIATES, "value")
            if name in rows.columns
        }
    )


def _is_control() -> Column:
    return (F.col("kind") == "perturbation") & (F.col("symbol") == CONTROL)


def _is_known() -> Column:
    return (
        F.col("dataset_code").isNotNull()
        & F.col("context_code").isNotNull()
        & F.col("readout_code").isNotNull()
    )


def _symbol_or_error(symbol_col: str, code_col: str, kind: str) -> Column:
    return F.coalesce(
        symbol_col,
        F.raise_error(
            F.format_string(f"{kind} code %d is outside the vocabulary", code_col)
        ),
    )
