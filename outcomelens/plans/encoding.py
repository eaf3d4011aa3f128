"""Jobs that add a text embedding to each company."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.modeling.encoders import TextEncoder
from outcomelens.modeling.stages import TextConcatenator
from outcomelens.operators.vectors import vector_states, expand_vector_to_columns
from outcomelens.plans.result import COMPANIES_TABLE, JobResult, publish_report
from outcomelens.schema import (
    TEXT_COLUMNS,
    VECTOR_COLUMN,
    VECTOR_DIMENSIONS,
    get_row_key,
)
from outcomelens.sources import files
from outcomelens.sources.inputs import read_companies
from outcomelens.sources.tables import read_table, write_table


def encode_companies(
    spark: SparkSession,
    table: str,
    output: str,
    encoder: TextEncoder,
    *,
    text_columns: Sequence[str] = TEXT_COLUMNS,
    wide: bool = False,
) -> JobResult:
    """Write the table with its ``combined_text`` and ``embedding`` as ``companies``, with ``metadata.json``.

    ``wide`` stores the vector as the columns ``emb_0``, ``emb_1`` and so on.
    """
    companies = TextConcatenator(inputCols=text_columns).transform(
        read_companies(spark, table, text_columns, spread=True)
    )
    vectors = encoder.encode(companies, "combined_text")
    location = files.join(output, COMPANIES_TABLE)
    encoded = write_table(
        expand_vector_to_columns(vectors, encoder.dimensions) if wide else vectors,
        location,
    )
    metadata = {
        "encoder": encoder.name,
        "rows": encoded.count(),
        "dimensions": encoder.dimensions,
        "text_columns": list(text_columns),
        "output": location,
    }
    return publish_report(encoded, metadata, output, "metadata.json")


def attach_vectors(
    spark: SparkSession,
    table: str,
    vectors: str,
    output: str,
    *,
    dimensions: int = VECTOR_DIMENSIONS,
) -> JobResult:
    """Join vectors made elsewhere to their companies, with ``metadata.json``.

    The companies with their repaired vectors are the table ``vectors/kind=company``. Vectors
    without a company are kept apart from it in ``vectors/kind=orphan``.
    """
    companies = read_companies(spark, table)
    validated = vector_states(
        companies,
        read_table(spark, vectors, [*get_row_key(companies), VECTOR_COLUMN]),
        dimensions,
    )
    location = files.join(output, "vectors")
    classified = with_columns(
        validated, kind="IF(vector_state = 'orphan', 'orphan', 'company')"
    )
    written = write_table(classified, location, partition_by="kind")
    state_counts = dict(
        sorted(aggregate(written, ["vector_state"], rows="count(*)").collect())
    )
    metadata = {
        "rows": sum(
            count for state, count in state_counts.items() if state != "orphan"
        ),
        "dimensions": dimensions,
        "vector_states": state_counts,
        "output": files.join(location, "kind=company"),
    }
    return publish_report(written, metadata, output, "metadata.json")
