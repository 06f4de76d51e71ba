"""Persist fitted models as single-row tables, so they can be stored, replaced and inspected like any other result."""

from dataclasses import astuple

from tablelens.sources.stored import StoredTable
from tablelens.sources.tables import create_local_table


def save_model(model, table: StoredTable, batch_name: str | None = None) -> None:
    """Save a dataclass model whose ``SCHEMA`` describes its fields."""
    table.replace(
        create_local_table(table.spark, [astuple(model)], model.SCHEMA), batch_name
    )


def load_model[Model](model_class: type[Model], table: StoredTable) -> Model:
    return model_class(**table.read().first().asDict())
