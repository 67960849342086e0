"""Model dependency graph: defines which inputs each model is built from."""

from collections.abc import Callable, Collection
from datetime import UTC, datetime
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.models import company_nav, dimensions, fund_nav, staging, star
from navforge.models.lineage import MODEL_TO_LAYER, STORED_MODELS
from navforge.session import run_concurrently
from navforge.sources.extracts import read_table
from navforge.sources.files import exists
from navforge.sources.schemas import COMPANY_DATA, FUND_DATA
from navforge.sources.scratch import materialize
from navforge.sources.warehouse import Warehouse

# Maps each stored model to the unpublished intermediate steps it can replace.
STEP_INPUTS = {
    "stg_fund": ("fund_rows",),
    "stg_company": ("company_rows",),
    "fct_company_valuation": ("valuation_versions", "latest_valuations"),
}


def _raise_missing_input(name: str) -> DataFrame:
    raise LookupError(f"This book was not given {name}")


class Book:
    """An investor's book: all models for one set of inputs, exposed as lazy DataFrames defined on first access.

    ``read`` loads input tables by name. Any model can be overridden by passing a DataFrame as a keyword argument.
    Downstream models then use the override, e.g. to compute marts from stored staging tables.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame] = _raise_missing_input,
        **overrides: DataFrame,
    ):
        self.read = read
        self.given = overrides
        for name, df in overrides.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise TypeError(f"There is no model named {name}")
            setattr(self, name, df)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a book from the extracts in ``data_dir``, falling back to its published models if it has none."""
        warehouse = Warehouse(spark, data_dir)
        has_extracts = any(
            exists(spark, f"{data_dir}/{name}.parquet")
            for name in (FUND_DATA, COMPANY_DATA)
        )
        if not has_extracts and warehouse.current_folder("staging", "stg_fund"):
            return cls.published(warehouse)
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def published(
        cls, warehouse: Warehouse, names: Collection[str] = STORED_MODELS
    ) -> Self:
        """Create a book from stored models. Raises ``NotPublishedError`` if any of them is missing."""
        return cls().using_stored(
            **{name: warehouse.read(MODEL_TO_LAYER[name], name) for name in names}
        )

    @classmethod
    def from_staging(cls, stg_fund: DataFrame, stg_company: DataFrame) -> Self:
        """Create a book from existing staging DataFrames."""
        return cls().using_stored(stg_fund=stg_fund, stg_company=stg_company)

    def using_stored(self, **stored_models: DataFrame) -> Self:
        """Return a copy that uses the given stored models, which also replace their upstream intermediate steps."""
        return self.using(
            **stored_models,
            **{
                step: df
                for name, df in stored_models.items()
                for step in STEP_INPUTS.get(name, ())
            },
        )

    def using(self, **overrides: DataFrame) -> Self:
        """Return a copy with additional model overrides."""
        return type(self)(self.read, **(self.given | overrides))

    def without_countries(self) -> Self:
        """Return a book whose staging models skip the country lookup, which no check depends on."""
        return self.from_staging(self.fund_rows, self.company_rows)

    def with_computed(self, names: Collection[str]) -> Self:
        """Return a copy with the named views materialized to scratch storage, for jobs that read them repeatedly."""
        materialized_dfs = run_concurrently(
            self.fund_rows.sparkSession,
            *[partial(materialize, self.model(name)) for name in names],
        )
        return self.using_stored(**dict(zip(names, materialized_dfs, strict=True)))

    def model(self, name: str) -> DataFrame:
        """Return a model by name."""
        return getattr(self, name)

    @property
    def extracts(self) -> dict[str, DataFrame]:
        """Both raw extracts, keyed by source name."""
        return {FUND_DATA: self.fund_data, COMPANY_DATA: self.company_data}

    @cached_property
    def fund_data(self) -> DataFrame:
        return self.read(FUND_DATA)

    @cached_property
    def company_data(self) -> DataFrame:
        return self.read(COMPANY_DATA)

    @cached_property
    def country_map(self) -> DataFrame:
        return self.read("country_map")

    @cached_property
    def country_lookup(self) -> DataFrame:
        return staging.country_lookup(self.country_map)

    @cached_property
    def fund_rows(self) -> DataFrame:
        """``stg_fund`` before the country lookup, for the many models that don't need countries."""
        return staging.clean_fund(self.fund_data)

    @cached_property
    def company_rows(self) -> DataFrame:
        """``stg_company`` before the country lookup."""
        return staging.clean_company(self.company_data)

    @cached_property
    def ingested_at(self) -> Column:
        """The ingestion timestamp shared by both staging models."""
        return F.lit(datetime.now(UTC))

    @cached_property
    def stg_fund(self) -> DataFrame:
        return staging.finalize_staging(
            self.fund_rows, self.country_lookup, self.ingested_at
        )

    @cached_property
    def stg_company(self) -> DataFrame:
        return staging.finalize_staging(
            self.company_rows, self.country_lookup, self.ingested_at
        )

    @cached_property
    def dim_fund(self) -> DataFrame:
        return star.dim_fund(self.fund_rows)

    @cached_property
    def dim_company(self) -> DataFrame:
        return star.dim_company(self.company_rows)

    @cached_property
    def holdings(self) -> DataFrame:
        return star.holdings(self.company_rows, self.fund_rows)

    @cached_property
    def bridge_fund_company(self) -> DataFrame:
        return star.bridge_fund_company(self.holdings)

    @cached_property
    def fct_fund_event(self) -> DataFrame:
        return star.fct_fund_event(self.fund_rows)

    @cached_property
    def valuation_versions(self) -> DataFrame:
        return star.valuation_versions(self.company_rows)

    @cached_property
    def latest_valuations(self) -> DataFrame:
        """``fct_company_valuation`` before unknown funds are filtered out, for models whose own joins drop them."""
        return star.latest_valuations(self.valuation_versions)

    @cached_property
    def fct_company_valuation(self) -> DataFrame:
        return star.fct_company_valuation(self.latest_valuations, self.fund_rows)

    @cached_property
    def nav_trail(self) -> DataFrame:
        return fund_nav.nav_trail(self.fct_fund_event)

    @cached_property
    def fund_nav(self) -> DataFrame:
        return fund_nav.fund_nav(self.nav_trail)

    @cached_property
    def commitments_to_date(self) -> DataFrame:
        return company_nav.commitments_to_date(
            self.fct_fund_event, self.valuation_versions
        )

    @cached_property
    def fund_ownership(self) -> DataFrame:
        return company_nav.fund_ownership(self.commitments_to_date, self.dim_fund)

    @cached_property
    def company_nav_ownership(self) -> DataFrame:
        # Take reporting dates from the deduplicated valuations too, so both join sides share one scan and one shuffle.
        dated_df = self.latest_valuations.filter(F.col("valuation_date").isNotNull())
        return company_nav.compute_ownership_nav(
            dated_df, self.using(valuation_versions=dated_df).fund_ownership
        )

    @cached_property
    def company_nav_scaled(self) -> DataFrame:
        return company_nav.compute_scaled_nav(self.latest_valuations, self.fund_nav)

    @cached_property
    def dim_fund_current(self) -> DataFrame:
        return dimensions.dim_fund_current(self.stg_fund)

    @cached_property
    def dim_company_current(self) -> DataFrame:
        return dimensions.dim_company_current(self.stg_company)

    @cached_property
    def fund_sectors(self) -> DataFrame:
        return dimensions.get_latest_attributes(self.fund_rows, "fund_name", ["sector"])

    @cached_property
    def company_sectors(self) -> DataFrame:
        return dimensions.get_latest_attributes(
            self.company_rows, "company_id", ["sector"]
        )

    @cached_property
    def fund_size_history(self) -> DataFrame:
        return dimensions.fund_size_history(self.fund_rows)
