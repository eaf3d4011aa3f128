"""Access to the tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from outcomelens.modeling.encoders import TokenTableEncoder
from outcomelens.modeling.linear_model import LinearModel
from outcomelens.operators.joins import Lookup
from outcomelens.session import run_concurrently
from outcomelens.sources import files, inputs
from outcomelens.sources.tables import read_table


@dataclass(frozen=True)
class DataFolder:
    """Locates and reads tables by their conventional names."""

    spark: SparkSession
    location: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return files.join(self.location, f"{table_name}.parquet")

    def table(self, table_name: str, *, spread: bool = False) -> DataFrame:
        """Read a table with its stored schema."""
        return read_table(self.spark, self.path(table_name), spread=spread)

    def raw_companies(self) -> DataFrame:
        """Read the raw company list with canonical column names."""
        return inputs.read_raw_companies(self.spark, self.path("raw_companies"))

    def export_lines(self) -> DataFrame:
        """Read the lines of the CSV exports."""
        return inputs.read_export_lines(self.spark, self.path("export_lines"))

    def profiles(self, *, spread: bool = False) -> DataFrame:
        """Read the model-ready company table."""
        return self.table("startup_profiles", spread=spread)

    def external_records(self) -> DataFrame:
        """Read the records from the external datasets."""
        return inputs.read_external_records(self.spark, self.path("external_companies"))

    def requests(self) -> DataFrame:
        """Read the scoring requests with their JSON payloads."""
        return inputs.read_requests(self.spark, self.path("score_requests"))

    def status_labels(self) -> Lookup:
        """Read the status-to-label lookup."""
        return inputs.read_status_labels(self.spark, self.path("status_labels"))

    def state_regions(self) -> Lookup:
        """Read the lookup from state code to region."""
        return inputs.read_state_regions(self.spark, self.path("state_regions"))

    def lookups(self) -> dict[str, Lookup]:
        """Return both lookups as keyword arguments for the preparation jobs."""
        status_labels, state_regions = run_concurrently(
            self.spark, self.status_labels, self.state_regions
        )
        return {"status_labels": status_labels, "state_regions": state_regions}

    def model(self, mode: str = "baseline") -> LinearModel:
        """Load the saved model for ``mode``."""
        return LinearModel.load(self.spark, self.path("model_terms"), mode)

    def encoder(self) -> TokenTableEncoder:
        """Load the saved text encoder."""
        return TokenTableEncoder.load(self.spark, self.path("token_vectors"))
