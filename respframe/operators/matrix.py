"""An experiment matrix: one array of measurements per sample, and a table mapping array positions to readouts."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.functions.symbols import typed_perturbation, typed_readout
from respframe.operators.joins import join_lookup, replace_values
from respframe.operators.vocabulary import Vocabulary
from respframe.schema import require_columns
from respframe.session import materialize


@dataclass(frozen=True)
class Matrix:
    """`samples` has `context`, `perturbation` and the measurements; `readouts` has `pos` and `readout`.

    Measurements are dense `values`, sparse `counts` of (pos, n), or both. An optional `split` column is preserved.
    Positions missing from `readouts` are dropped, and several positions may map to the same readout.
    """

    samples: DataFrame
    readouts: DataFrame

    def __post_init__(self) -> None:
        require_columns(self.samples, ["perturbation"], "the sample table")
        require_columns(self.readouts, ["pos", "readout"], "the readout table")

    @classmethod
    def from_targets(cls, samples: DataFrame, readouts: DataFrame) -> "Matrix":
        """Derive the names from `perturbation_type`, `perturbation_target`, `readout_type` and `readout_target`."""
        perturbation = typed_perturbation(
            "perturbation_target", F.col("perturbation_type")
        )
        readout = typed_readout("readout_target", F.col("readout_type"))
        return cls(
            samples.withColumn("perturbation", perturbation),
            readouts.withColumn("readout", readout),
        )

    @classmethod
    def from_wide(cls, df: DataFrame, readout_columns: Sequence[str]) -> "Matrix":
        """Create a matrix from a wide-format table with one column per readout."""
        values = F.array(
            [
                F.col(f"`{name.replace('`', '``')}`").cast("double")
                for name in readout_columns
            ]
        )
        readouts = df.sparkSession.range(1).select(
            F.posexplode(F.lit(list(readout_columns))).alias("pos", "readout")
        )
        return cls(df.withColumn("values", values).drop(*readout_columns), readouts)

    @property
    def replicate_key(self) -> list[str]:
        """The columns that identify a group of replicate samples."""
        return [
            name
            for name in ("context", "perturbation", "split")
            if name in self.samples.columns
        ]

    def entries(self) -> DataFrame:
        """Convert to long format: one row per sample and readout position, with `pos`, `readout` and `value`."""
        if "values" in self.samples.columns:
            exploded = self.samples.select(
                "*", F.posexplode("values").alias("pos", "value")
            )
        else:
            max_pos = self.readouts.agg(F.max("pos")).first()[0] or 0
            missing_positions = F.array_except(
                F.sequence(F.lit(0), F.lit(max_pos)), "counts.pos"
            )
            zero_entries = F.transform(
                missing_positions,
                lambda pos: F.struct(pos.alias("pos"), F.lit(0).alias("n")),
            )
            exploded = self.samples.select(
                "*", F.inline(F.concat("counts", zero_entries)).alias("pos", "value")
            )
        exploded = exploded.withColumn("pos", F.col("pos").cast("long")).drop(
            "values", "counts"
        )
        return join_lookup(
            exploded, self.readouts.select("pos", "readout"), "pos", "inner"
        )

    def only(self, contexts: DataFrame) -> "Matrix":
        """Filter the samples to the given contexts."""
        return replace(
            self,
            samples=self.samples.join(
                contexts.select("context"), "context", "left_semi"
            ),
        )

    def renamed(self, mapping: DataFrame) -> "Matrix":
        """Rename perturbations and readouts using a two-column (old, new) mapping."""
        mapping = materialize(mapping)
        readouts = materialize(replace_values(self.readouts, "readout", mapping))
        return Matrix(replace_values(self.samples, "perturbation", mapping), readouts)

    def verified(self) -> "Matrix":
        """Return the matrix unchanged, or raise ValueError if any perturbation or readout name is null."""
        for df, col_name in (
            (self.samples, "perturbation"),
            (self.readouts, "readout"),
        ):
            if not df.where(F.col(col_name).isNull()).isEmpty():
                raise ValueError(f"the matrix lacks a {col_name} name")
        return self

    def encoded(self, vocabulary: Vocabulary | None = None) -> "Matrix":
        """Add `context_code` and `perturbation_codes` to the samples, and `readout_code` to the readouts.

        By default, the vocabulary is built from the matrix. Unknown perturbation components map to the control code,
        and an unknown context or readout raises ValueError.
        """
        labels = materialize(self.samples.select("context", "perturbation").distinct())
        vocabulary = vocabulary or Vocabulary.from_rows(
            labels, self.readouts.select("readout")
        )
        perturbation_codes = vocabulary.perturbation_codes(
            labels.select("perturbation").distinct()
        )
        codes = materialize(
            join_lookup(
                vocabulary.with_code(labels, "context"),
                perturbation_codes,
                "perturbation",
            )
        )
        samples = join_lookup(self.samples, codes, ["context", "perturbation"])
        return Matrix(samples, vocabulary.with_code(self.readouts, "readout"))
