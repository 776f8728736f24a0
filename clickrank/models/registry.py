"""Save and load models by case-insensitive name and version."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import asdict
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from clickrank.models.attention import AttentionModel
from clickrank.models.tensors import UnknownModelError
from clickrank.models.two_tower import TwoTowerModel
from clickrank.operators import quantization
from clickrank.plans.frames import run_concurrently
from clickrank.plans.lookup import Lookup
from clickrank.shape import SampleShape
from clickrank.sources import folders
from clickrank.sources.dataset import Dataset

Model = AttentionModel | TwoTowerModel
NameAndVersion = tuple[str, int]

# The served version of each model kind, which jobs use by default.
SERVED_VERSIONS = {AttentionModel.kind: 2, TwoTowerModel.kind: 1}

_MODEL_CARD_FILE = "card.json"


class ModelSource(ABC):
    """Interface for listing and loading stored models."""

    @abstractmethod
    def listing(self) -> list[NameAndVersion]:
        """Return the sorted (name, version) pairs of all fully written models."""

    @abstractmethod
    def default_version(self, name: str) -> int:
        """Return the version to use when none is specified."""

    @abstractmethod
    def load(self, name: str, version: int) -> Model:
        """Load a model, raising :class:`UnknownModelError` if it does not exist."""

    def matching(
        self, name: str | None = None, version: int | None = None
    ) -> list[NameAndVersion]:
        """Filter the listing by optional name and version, raising if nothing matches."""
        matches = [
            (stored_name, stored_version)
            for stored_name, stored_version in self.listing()
            if (name is None or name.lower() == stored_name)
            and version in (None, stored_version)
        ]
        if not matches:
            raise UnknownModelError(
                f"no stored model has name {name!r} and version {version}"
            )
        return matches

    def resolve(self, name: str, version: int | None = None) -> tuple[Model, int]:
        """Load the requested or default version and return the model with its version."""
        version = self.default_version(name) if version is None else version
        return self.load(name, version), version

    def versions(self, name: str) -> list[int]:
        """Return the stored versions of a model, oldest first."""
        return [
            version
            for stored_name, version in self.listing()
            if stored_name == name.lower()
        ]


class ModelTables(ModelSource):
    """Models bundled with a dataset, stored in ``model_weights`` and related tables."""

    def __init__(self, data: Dataset) -> None:
        self.data = data
        self._weights = data.table("model_weights")

    def listing(self) -> list[NameAndVersion]:
        models_df = self._weights.select(
            lower("model_name"), "model_version"
        ).distinct()
        return sorted(map(tuple, models_df.collect()))

    def default_version(self, name: str) -> int:
        """Return the served version, or the latest if none is configured."""
        return SERVED_VERSIONS.get(name.lower()) or self.matching(name)[-1][1]

    def load(self, name: str, version: int) -> Model:
        weights_df = self._weights.filter(_matches_model(name, version)).select(
            "tensor", "row_no", "vec"
        )
        if name.lower() == TwoTowerModel.kind:
            model = TwoTowerModel(weights_df, self.data.table("id_vectors"))
        else:
            vocab_df = self.data.table("model_words", optional=True)
            model = AttentionModel(
                weights_df, vocab_df.withColumnRenamed("row_no", "token_id")
            )
        if not model.dense.value:
            raise UnknownModelError(f"there is no version {version} of model {name!r}")
        return model


class ModelRegistry(ModelSource):
    """Versioned models stored as tables under ``<root>/<name>/``, safe for concurrent writers.

    Each save writes its tables to a unique folder, then commits a version by creating
    ``<version>/card.json``, which records the model's kind, dimensions and tables. Only one writer
    can create a given card; the others retry with the next version. Versions are therefore atomic
    and immutable, and a failed save does not consume a version number.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    def listing(self) -> list[NameAndVersion]:
        return sorted(
            (name, int(version))
            for name in folders.children(self.spark, self.root)
            for version in folders.children(self.spark, folders.join(self.root, name))
            if version.isdigit() and self._read_card(name, int(version))
        )

    def save(
        self,
        model: Model,
        name: str | None = None,
        version: int | None = None,
        *,
        after: int = 0,
    ) -> int:
        """Save a model and return its version. ``name`` defaults to the model's kind.

        ``version`` defaults to the next version greater than ``after``. Raises
        :class:`FileExistsError` if an explicit ``version`` exists or another writer commits it first.
        """
        tables = {"weights": model.weights}
        if isinstance(model, AttentionModel):
            tables["vocabulary"] = model.vocabulary
        else:
            tables["id_vectors"] = model.id_vectors
            if model.dictionaries is not None:
                tables["dictionaries"] = model.dictionaries
        name = name or model.kind
        return self._store(model, name, self._wanted(name, version, after), tables)

    def adopt(self, model: Model, name: str, version: int) -> None:
        """Import a model under its original version, unless that version is already registered."""
        with suppress(FileExistsError):
            self.save(model, name, version)

    def save_quantized(
        self,
        model: AttentionModel,
        name: str,
        version: int | None,
        validate: Callable[[Model], None],
    ) -> int:
        """Save a model as 8-bit ``codes`` and ``scales``, which are dequantised on load.

        The version is committed only if the reloaded model passes ``validate``.
        """
        scales = Lookup(
            quantization.fit_scales(model.weights, "tensor"), ["tensor"], pinned=True
        )
        codes_df = quantization.quantize(model.weights, scales).select(
            "tensor", "row_no", "codes"
        )
        tables = {
            "codes": codes_df,
            "scales": scales.table,
            "vocabulary": model.vocabulary,
        }
        return self._store(model, name, self._wanted(name, version), tables, validate)

    def card(self, name: str, version: int) -> dict:
        """Return the model card describing a version's kind, dimensions and tables."""
        if card := self._read_card(name, version):
            return card
        raise UnknownModelError(
            f"{self.root} has no complete version {version} of model {name!r}"
        )

    def codes(self, name: str, version: int) -> DataFrame:
        """Return the ``codes`` of a quantised version, joined with their ``scale``."""
        return _join_codes_with_scales(self._tables(name, self.card(name, version)))

    def attach(self, name: str, version: int, title: str, metadata: dict) -> None:
        """Save metadata, such as calibration results, alongside a model version."""
        self._place(name, version).write_record(f"notes/{title}.json", metadata)

    def attachment(self, name: str, version: int, title: str) -> dict | None:
        """Return the metadata saved by :meth:`attach` under ``title``, or None."""
        return self._place(name, version).record(f"notes/{title}.json")

    def default_version(self, name: str) -> int:
        """Return the latest version."""
        return self.matching(name)[-1][1]

    def load(self, name: str, version: int) -> Model:
        card = self.card(name, version)
        return _build_model(card, self._tables(name, card))

    def _tables(self, name: str, card: dict) -> dict[str, DataFrame]:
        dataset = self._place(name, card["folder"])
        return {
            table: folders.read_table(self.spark, schema, dataset.path(table))
            for table, schema in card["tables"].items()
        }

    def _wanted(self, name: str, version: int | None, after: int = 0) -> Iterable[int]:
        """Return the candidate versions for a save, in the order to try them."""
        if version is None:
            return count(max([after, *self.versions(name)]) + 1)
        if self._read_card(name, version):
            raise _version_exists_error(name, version)
        return [version]

    def _store(
        self,
        model: Model,
        name: str,
        candidate_versions: Iterable[int],
        tables: dict[str, DataFrame],
        validate: Callable[[Model], None] | None = None,
    ) -> int:
        folder = f"tables/{uuid.uuid4().hex}"

        def write_table(table: str) -> int:
            observation = Observation()
            observed_df = tables[table].observe(observation, F.count("*").alias("rows"))
            self._place(name, folder).write(table, observed_df)
            return observation.get["rows"]

        write_tasks = (partial(write_table, table) for table in tables)
        width, *row_counts = run_concurrently(
            self.spark, lambda: model.width, *write_tasks
        )
        card = {
            "kind": model.kind,
            "width": width,
            "folder": folder,
            "rows": dict(zip(tables, row_counts)),
            "tables": {table: df.schema.toDDL() for table, df in tables.items()},
        }
        if isinstance(model, AttentionModel):
            card |= {"heads": model.heads, **asdict(model.shape)}
        if validate:
            validate(_build_model(card, self._tables(name, card)))
        for version in candidate_versions:
            card_path = folders.join(self._place(name, version).root, _MODEL_CARD_FILE)
            if folders.create_record(self.spark, card_path, card):
                return version
        raise _version_exists_error(name, version)

    def _read_card(self, name: str, version: int) -> dict | None:
        """Read a model card, if present. Its ``folder`` defaults to the version directory."""
        card = self._place(name, version).record(_MODEL_CARD_FILE)
        return card and {"folder": str(version), **card}

    def _place(self, name: str, folder: str | int) -> Dataset:
        return Dataset(
            self.spark,
            folders.join(self.root, folders.validate_folder_name(name).lower(), folder),
        )


def open_model_source(data: Dataset, registry_dir: str | None = None) -> ModelSource:
    """Open the registry at ``registry_dir`` if given, otherwise the dataset's bundled models."""
    return (
        ModelRegistry(data.spark, registry_dir) if registry_dir else ModelTables(data)
    )


def load(
    data: Dataset,
    name: str,
    version: int | None = None,
    registry_dir: str | None = None,
) -> Model:
    """Load a model from the source returned by :func:`open_model_source`.

    ``version`` defaults to the latest for a registry and to the served version for a dataset.
    """
    model, _ = open_model_source(data, registry_dir).resolve(name, version)
    return model


def get_exported_file(data: Dataset, name: str = AttentionModel.kind) -> DataFrame:
    """Return the ``model_files`` row for the served version."""
    return data.table("model_files").filter(_matches_model(name, SERVED_VERSIONS[name]))


def _build_model(card: dict, tables: dict[str, DataFrame]) -> Model:
    if card["kind"] == TwoTowerModel.kind:
        return TwoTowerModel(**tables)
    weights_df = tables.get("weights")
    if weights_df is None:
        vec = quantization.dequantize().alias("vec")
        weights_df = _join_codes_with_scales(tables).select("tensor", "row_no", vec)
    shape = SampleShape(card["title_len"], card["hist_slots"])
    return AttentionModel(
        weights_df, tables["vocabulary"], card["heads"], shape, card["width"]
    )


def _version_exists_error(name: str, version: int) -> FileExistsError:
    return FileExistsError(f"version {version} of model {name!r} is already registered")


def _join_codes_with_scales(tables: dict[str, DataFrame]) -> DataFrame:
    return Lookup(tables["scales"], ["tensor"]).join(tables["codes"], "inner")


def _matches_model(name: str, version: int) -> Column:
    return (lower("model_name") == name.lower()) & (col("model_version") == version)
