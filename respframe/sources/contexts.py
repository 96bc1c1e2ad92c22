"""Study definitions, a cache of preprocessed contexts, and a registry for looking up contexts by id."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import wraps
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.fingerprints import code_hash
from respframe.functions.symbols import cache_label
from respframe.operators.joins import union_all
from respframe.operators.labels import Terms
from respframe.operators.matrix import Matrix
from respframe.operators.preprocessing import DEFAULT_PREPROCESSING, PREPROCESSINGS
from respframe.operators.splits import with_context_split
from respframe.registry import Registry
from respframe.schema import COVARIATES, DEFAULT_SEED
from respframe.session import (
    collect_metadata,
    materialize_with_metrics,
    run_concurrently,
    create_local_dataframe,
)
from respframe.sources.store import ShardStore

_MAX_CONCURRENT_STUDIES = 4


class GeneNameMapping(NamedTuple):
    """A loader for the (old, new) gene symbol table, and a hash that changes whenever the table changes."""

    load: Callable[[], DataFrame]
    source_hash: str


@dataclass(frozen=True)
class Study:
    """A data source with one or more contexts. `name` populates the `dataset` column.

    `build` is called only when a conversion is needed. Its input data is fingerprinted by `source_hash` and the files
    under `inputs`. Gene names are updated by `gene_names`, if given, and then mapped to the shared symbols by
    `naming`, if given. A context's id concatenates `id_prefix`, its name and `id_suffix`. `preprocessing` is the
    study's default preprocessing method.
    """

    name: str
    build: Callable[[], Matrix]
    source_hash: str
    description: str = ""
    id_prefix: str = ""
    id_suffix: str = ""
    naming: Callable[[Matrix], Matrix] | None = None
    preprocessing: str = DEFAULT_PREPROCESSING
    gene_names: GeneNameMapping | None = None
    inputs: tuple[str, ...] = ()

    def context_id(self, context_col: str = "context") -> Column:
        return F.concat(F.lit(self.id_prefix), context_col, F.lit(self.id_suffix))

    def matrix(self) -> Matrix:
        matrix = (
            self.build().renamed(self.gene_names.load())
            if self.gene_names
            else self.build()
        )
        return self.naming(matrix) if self.naming else matrix


class CachedContexts(NamedTuple):
    """Labelled long-format rows read from the cache, and the ids of the contexts that had to be `rebuilt`."""

    rows: DataFrame
    rebuilt: list[str]


class ContextCache:
    """A cache of preprocessed contexts, backed by a shard store and rebuilt only when stale.

    There is one folder per context, preprocessing method and gene renaming option. Its manifest fingerprints the
    inputs and code, so editing a loader or preprocessing method invalidates only the folders that depend on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: int = DEFAULT_SEED,
        preprocessings: Registry[Callable[[Matrix], DataFrame]] = PREPROCESSINGS,
    ):
        self.spark = spark
        self.root = root
        self.seed = seed
        self.preprocessings = preprocessings
        self._busy: dict[tuple[str, str], Lock] = {}

    def load(
        self,
        study: Study,
        preprocessing: str | None = None,
        contexts: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return labelled long-format rows for `contexts` (default: all), rebuilding stale ones in a single job."""
        return self.refresh(study, preprocessing, contexts).rows

    def refresh(
        self,
        study: Study,
        preprocessing: str | None = None,
        contexts: Sequence[str] | None = None,
    ) -> CachedContexts:
        """Return the same rows as `load`, along with the ids of the rebuilt contexts."""
        preprocessing = preprocessing or study.preprocessing
        preprocess = self.preprocessings.get(preprocessing)
        fingerprint = self._recipe(study, preprocess)
        matrix = study.matrix() if contexts is None else None
        context_rows = [{"context": context} for context in contexts or ()]
        requested_df = (
            matrix.samples
            if matrix
            else create_local_dataframe(self.spark, context_rows, "context string")
        )

        def rebuild_contexts(stale_df: DataFrame) -> DataFrame:
            return _finish(
                preprocess((matrix or study.matrix()).only(stale_df)),
                study.name,
                self.seed,
            )

        variant = f"{preprocessing}-renamed" if study.gene_names else preprocessing
        store = ShardStore(
            self.spark, self.root, label=cache_label(study.context_id(), variant)
        )
        # Lock so that concurrent requests for the same folders wait for a single rebuild instead of duplicating it.
        with self._busy.setdefault((study.name, variant), Lock()):
            states_df, fresh, rebuilt = store.refresh(
                requested_df.withColumn("dataset", F.lit(study.name)),
                rebuild_contexts,
                fingerprint,
            )
        ids = collect_metadata(
            states_df.where(F.col("folder").isin(rebuilt)).select(study.context_id()),
            "contexts",
        )
        return CachedContexts(
            store.read_folders(store.catalog(fresh + rebuilt)),
            sorted(name for (name,) in ids),
        )

    def _recipe(self, study: Study, preprocess: Callable[[Matrix], DataFrame]) -> str:
        load_gene_names, gene_names_hash = study.gene_names or (None, "")
        files_hash = (
            files.fingerprint(self.spark, *study.inputs) if study.inputs else ""
        )
        parts = {
            "inputs": hashlib.sha256(
                f"{study.source_hash}/{files_hash}/{gene_names_hash}".encode()
            ).hexdigest()[:16],
            "loader": code_hash(study.build, study.naming, load_gene_names),
            "preprocessing": code_hash(preprocess, Matrix, _finish),
            "seed": self.seed,
        }
        return " ".join(f"{name}={part}" for name, part in parts.items())


def _finish(rows: DataFrame, dataset: str, seed: int) -> DataFrame:
    """Validate preprocessed rows, assign splits and conform them to the response schema."""
    has_null_name = F.col("perturbation").isNull() | F.col("readout").isNull()
    rows, metrics = materialize_with_metrics(
        rows.drop("n_samples"), n_unnamed=F.count_if(has_null_name)
    )
    if metrics["n_unnamed"]:
        raise ValueError(
            f"{metrics['n_unnamed']} rows of {dataset} lack a perturbation or readout name"
        )
    numeric_cols = {
        name: F.col(name) if name in rows.columns else F.lit(None)
        for name in (*COVARIATES, "value")
    }
    output_cols = {"dataset": F.lit(dataset)} | {
        name: column.cast("double") for name, column in numeric_cols.items()
    }
    return with_context_split(rows, seed).withColumns(output_cols)


class ContextRegistry(Registry[tuple[Study, str]]):
    """A registry that maps each context id to its study and context name.

    Loading with `rename_genes` updates gene symbols using `gene_names`. Only exact, full-name matches are replaced.
    """

    def __init__(self, gene_names: GeneNameMapping | None = None) -> None:
        super().__init__("context")
        self.gene_names = gene_names

    def add_study(self, study: Study, contexts: Iterable[str]) -> list[str]:
        """Register contexts of a study and return their ids."""
        ids = {
            context: f"{study.id_prefix}{context}{study.id_suffix}"
            for context in contexts
        }
        for context, registered_id in ids.items():
            description = (
                f"{study.description} Context: {context}."
                if study.id_prefix
                else study.description
            )
            self.add(registered_id, (study, context), description or context)
        return list(ids.values())

    def add_context(
        self,
        name: str,
        build: Callable[[], Matrix],
        inputs: Sequence[str] = (),
        version: str = "",
    ) -> None:
        """Register a user-defined matrix as the context `name`.

        Its cache is invalidated when the code of `build` or any file under `inputs` changes. If it has other
        dependencies, such as a database, bump `version` whenever they change.
        """

        @wraps(getattr(build, "func", build))
        def build_context() -> Matrix:
            matrix = build()
            return Matrix(
                matrix.samples.withColumn("context", F.lit(name)), matrix.readouts
            )

        self.add_study(
            Study(
                name,
                build_context,
                version,
                (build_context.__doc__ or "").strip(),
                inputs=tuple(inputs),
            ),
            [name],
        )

    def matching(self, terms: Terms) -> list[str]:
        """Return the ids matching `terms`, trying an exact match for each term and falling back to substrings."""
        names, selected = self.names(), set()
        for term in [terms] if isinstance(terms, str) else terms:
            matches = (
                [term] if term in names else [name for name in names if term in name]
            )
            if not matches:
                raise ValueError(f"unknown context {term!r}; choose from {names}")
            selected.update(matches)
        return sorted(selected)

    def matrix(
        self, terms: Terms, rename_genes: bool = False, seed: int = DEFAULT_SEED
    ) -> Matrix:
        """Return the raw matrix for selected contexts of one study, with validated names and a `split` per sample."""
        contexts_by_study = self._by_study(terms, rename_genes)
        if len(contexts_by_study) != 1:
            raise ValueError(
                f"a matrix takes the contexts of exactly one study, got {[s.name for s in contexts_by_study]}"
            )
        ((study, contexts),) = contexts_by_study.items()
        matrix = study.matrix()
        samples_df = matrix.samples.where(F.col("context").isin(contexts))
        if "counts" in samples_df.columns:
            # Cells without a perturbation target are only used to normalise counts.
            samples_df = samples_df.where(F.col("perturbation").isNotNull())
        return Matrix(
            with_context_split(
                Matrix(samples_df, matrix.readouts).verified().samples, seed
            ),
            matrix.readouts,
        )

    def load(
        self,
        terms: Terms,
        cache: ContextCache,
        preprocessing: str | None = None,
        rename_genes: bool = False,
    ) -> DataFrame:
        """Return the union of the selected contexts' labelled rows, with context ids in the `context` column.

        If `preprocessing` is omitted, each study uses its own default.
        """
        return self.refresh(terms, cache, preprocessing, rename_genes).rows

    def refresh(
        self,
        terms: Terms,
        cache: ContextCache,
        preprocessing: str | None = None,
        rename_genes: bool = False,
    ) -> CachedContexts:
        """Return the same rows as `load`, along with the rebuilt context ids. Studies are refreshed concurrently."""
        contexts_by_study = self._by_study(terms, rename_genes)

        def refresh_study(study: Study) -> CachedContexts:
            rows, rebuilt_ids = cache.refresh(
                study, preprocessing, contexts_by_study[study]
            )
            return CachedContexts(
                rows.withColumn("context", study.context_id()), rebuilt_ids
            )

        results = run_concurrently(
            cache.spark, refresh_study, contexts_by_study, _MAX_CONCURRENT_STUDIES
        )
        return CachedContexts(
            union_all(df for df, _ in results),
            sorted(name for _, ids in results for name in ids),
        )

    def _by_study(self, terms: Terms, rename_genes: bool) -> dict[Study, list[str]]:
        if rename_genes and self.gene_names is None:
            raise ValueError("this registry has no table of gene names")
        contexts_by_study = defaultdict(list)
        for study, context in map(self.get, self.matching(terms)):
            contexts_by_study[
                replace(study, gene_names=self.gene_names) if rename_genes else study
            ].append(context)
        return contexts_by_study
