"""JSON Lines deliveries.

The consent export may arrive as JSON Lines, one object per row, with null values left
out of the objects. Types are inferred by scanning the text (``sampling_ratio`` can
lower the cost on very large deliveries), and the contracted keys are projected in
order; a key absent from every line is a contract error naming it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retail_layers.sources.tables import CONTACT_CONSENTS, TableSpec, read_table


def read_json_lines(spark: SparkSession, path: str, spec: TableSpec, schema: StructType | None = None,
                    sampling_ratio: float = 1.0) -> DataFrame:
    """Read a JSON Lines delivery of ``spec`` projected to its contracted columns."""
    options = {"samplingRatio": str(sampling_ratio), "mode": "PERMISSIVE"}
    return read_table(spark, path, spec.columns, format="json", schema=schema, options=options)


def read_consent_export(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """The consent export delivered as JSON Lines, in contract order."""
    return read_json_lines(spark, path, CONTACT_CONSENTS, sampling_ratio=sampling_ratio)
