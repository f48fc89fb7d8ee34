"""Model dependencies and build order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.models import core, marts, silver

type TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Model:
    """A transformation, named after its function, and the parent tables it takes as arguments.

    ``to_store`` returns the same rows but does some work eagerly, which pays off only if all columns are needed.
    """

    transform: Callable[..., DataFrame]
    parents: tuple[str, ...]
    to_store: Callable[..., DataFrame] | None = None

    @property
    def name(self) -> str:
        return self.transform.__name__

    def derive(self, read_table: TableReader) -> DataFrame:
        """Build the model's query plan from its parent tables."""
        return self.transform(*map(read_table, self.parents))

    def derive_to_store(self, read_table: TableReader) -> DataFrame:
        """Build the model for a full write, using ``to_store`` if it is defined."""
        return (self.to_store or self.transform)(*map(read_table, self.parents))


SILVER = (
    Model(silver.silver_sales, ("bronze_sales",), silver.silver_sales_to_store),
    Model(silver.silver_customer, ("bronze_customer",)),
    Model(silver.silver_product, ("bronze_product",)),
    Model(silver.silver_region, ("bronze_region",)),
)
CORE = (
    Model(core.fct_sales, ("silver_sales", "silver_product", "silver_region")),
    Model(core.dim_customer, ("silver_customer",)),
    Model(core.dim_product, ("silver_product",)),
    Model(core.dim_region, ("silver_region",)),
    Model(core.dim_date, ("silver_sales",)),
)
MARTS = (
    Model(marts.mart_sales_daily, ("fct_sales",)),
    Model(marts.mart_sales_monthly, ("fct_sales",)),
    Model(marts.mart_customer_360, ("fct_sales", "dim_customer")),
    Model(marts.mart_product_performance, ("fct_sales", "dim_product")),
    Model(marts.mart_region_performance, ("fct_sales", "dim_region")),
)

# Models in a stage depend only on earlier stages, so they can be built in parallel.
STAGES = (SILVER, CORE, MARTS)
MODELS = {model.name: model for stage in STAGES for model in stage}


def get_model_names(*stages: tuple[Model, ...]) -> list[str]:
    """Return the names of the models in the given stages, in build order."""
    return [model.name for stage in stages for model in stage]
