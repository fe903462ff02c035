"""Persist fitted models in a warehouse, so that a model and its scores are published in the same commit."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.ml import PipelineModel

from claimstar.sources.warehouse import Warehouse


def save_model(
    warehouse: Warehouse, name: str, model: PipelineModel | None, metadata: Any
) -> None:
    """Save an optional model with JSON-serializable metadata, replacing any previous model with the same name."""
    model_dir = None
    if model is not None:
        model_dir = f"_models/{name}-{uuid.uuid4().hex}"
        model.save(f"{warehouse.root}/{model_dir}")
    warehouse.set_mark(name, {"folder": model_dir, "notes": metadata})


def load_model(warehouse: Warehouse, name: str) -> tuple[PipelineModel | None, Any]:
    """Load the latest model and metadata saved under `name`."""
    entry = warehouse.mark(name)
    if entry is None:
        raise LookupError(f"no model {name} in {warehouse.root}")
    model = (
        PipelineModel.load(f"{warehouse.root}/{entry['folder']}")
        if entry["folder"]
        else None
    )
    return model, entry["notes"]
