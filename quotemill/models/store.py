"""Versioned warehouse storage for small, fixed-size model parameters and evaluation reports."""

from typing import Any

from quotemill.storage.records import RecordStore
from quotemill.storage.warehouse import Warehouse


def save(warehouse: Warehouse, name: str, document: dict[str, Any]) -> None:
    """Save `document` as the latest version of `name`, retaining older versions for comparison."""
    model_store = _open_model_store(warehouse, name)
    model_store.publish(model_store.latest().number + 1, document)


def load(warehouse: Warehouse, name: str) -> dict[str, Any]:
    """Load the latest document saved under `name`."""
    version, document = _open_model_store(warehouse, name).latest()
    if not version:
        raise FileNotFoundError(
            f"No {name} has been saved in {warehouse.root.path} yet."
        )
    return document


def _open_model_store(warehouse: Warehouse, name: str) -> RecordStore:
    return RecordStore(warehouse.root / "models" / name)
