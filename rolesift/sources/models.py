"""Model persistence: a manifest listing the roles in bank order, and one subfolder per role.

Each model is stored with its ordered keywords to keep features consistent between training and scoring.
Subfolders are numbered because role names may contain any character.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from rolesift.operators.bank import Bank, RoleModel
from rolesift.runtime import run_concurrently
from rolesift.sources import files
from rolesift.sources.tables import current_folder, latest_version, new_version

MANIFEST_FILE = "manifest.json"
MODEL_FILE = "model.json"


def check_overwrite_allowed(spark: SparkSession, path: str, replace: bool) -> None:
    """Raise ``FileExistsError`` if ``path`` contains saved models and ``replace`` is false."""
    if not replace and latest_version(spark, path):
        raise FileExistsError(
            f"{path} already holds a saved model; ask to replace it, or choose another folder."
        )


def save_bank(
    spark: SparkSession, bank: Bank, path: str, replace: bool = False
) -> None:
    """Save a bank of one or more models. Readers see the previous bank until the new one is committed."""

    def save_model(model: RoleModel, folder: str) -> None:
        files.write_json(spark, f"{folder}/{MODEL_FILE}", vars(model))

    _save_roles(
        spark,
        path,
        {model.name: partial(save_model, model) for model in bank.models},
        replace,
    )


def load_bank(spark: SparkSession, path: str) -> Bank:
    """Load a bank in manifest order, raising an error if a listed model is missing."""
    folders = _role_folders(spark, path).values()
    return Bank(
        [
            RoleModel(**files.read_json(spark, f"{folder}/{MODEL_FILE}"))
            for folder in folders
        ]
    )


def is_linear_bank(spark: SparkSession, path: str) -> bool:
    """Return whether a folder with a manifest was written by ``save_bank`` rather than ``save_mllib_bank``."""
    return all(
        files.exists(spark, f"{folder}/{MODEL_FILE}")
        for folder in list(_role_folders(spark, path).values())[:1]
    )


def save_mllib_bank(
    spark: SparkSession,
    models: Mapping[str, PipelineModel],
    path: str,
    replace: bool = False,
) -> None:
    """Save one MLlib model per role, in the order of ``models``."""
    _save_roles(
        spark, path, {role: model.save for role, model in models.items()}, replace
    )


def load_mllib_bank(
    spark: SparkSession, path: str, roles: Sequence[str] | None = None
) -> dict[str, PipelineModel]:
    """Load one MLlib model per role, in order, raising an error if any is missing.

    Pass ``roles`` if there is no manifest. Each model is then loaded from a subfolder named after its role,
    optionally wrapped in single quotes.
    """
    folders = _role_folders(spark, path, roles)
    loaders = [partial(PipelineModel.load, folder) for folder in folders.values()]
    return dict(zip(folders, run_concurrently(spark, *loaders)))


def load_mllib_classifier(path: str, name: str, keywords: Sequence[str]) -> RoleModel:
    """Load an MLlib logistic regression over binary keyword features as a ``RoleModel`` for ``save_bank``."""
    model = LogisticRegressionModel.load(path)
    if len(keywords) > model.numFeatures:
        raise ValueError(
            f"The model at {path} has {model.numFeatures} slots, too few for {len(keywords)} keywords."
        )
    return RoleModel(
        name, list(keywords), model.coefficients.toArray().tolist(), model.intercept
    )


def _save_roles(
    spark: SparkSession,
    path: str,
    writers: Mapping[str, Callable[[str], None]],
    replace: bool,
) -> None:
    """Write the manifest and call each role's writer with its assigned folder."""
    check_overwrite_allowed(spark, path, replace)
    entries = [
        {"role": role, "folder": f"role-{index:03d}"}
        for index, role in enumerate(writers)
    ]
    with new_version(spark, path) as root:
        files.write_json(spark, f"{root}/{MANIFEST_FILE}", entries)
        run_concurrently(
            spark,
            *(
                partial(writers[entry["role"]], f"{root}/{entry['folder']}")
                for entry in entries
            ),
        )


def _role_folders(
    spark: SparkSession, path: str, roles: Sequence[str] | None = None
) -> dict[str, str]:
    root = current_folder(spark, path)
    existing = set(files.list_names(spark, root))
    if roles is None:
        folder_names = {
            entry["role"]: entry["folder"]
            for entry in files.read_json(spark, f"{root}/{MANIFEST_FILE}")
        }
    else:
        folder_names = {
            role: f"'{role}'" if f"'{role}'" in existing else role for role in roles
        }
    if missing := [role for role, name in folder_names.items() if name not in existing]:
        raise FileNotFoundError(f"{root} has no model folder for: {', '.join(missing)}")
    return {role: f"{root}/{name}" for role, name in folder_names.items()}
