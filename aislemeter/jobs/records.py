"""Spec-driven record extraction from a table of pages. Supporting a new shop or site only requires a spec."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from aislemeter.analytics.records import extract_records
from aislemeter.operators.frames import repartition_if_small
from aislemeter.sources.specs import ExtractionSpec


@dataclass(frozen=True)
class ExtractedRecords:
    """Stored extraction results: valid records in `kept`, and invalid ones with their failed_field in `rejected`."""

    kept: DataFrame
    rejected: DataFrame


def write_records(
    pages_df: DataFrame, spec: ExtractionSpec, output: str, html: str = "html"
) -> ExtractedRecords:
    """Extract records from `pages_df`, write them to a new `<name>_records` table and read them back.

    Valid records go to the `record_status=kept` partition, and invalid ones are quarantined in
    `record_status=rejected`. A single job writes both, so each page is parsed once and an interrupted run commits
    neither.
    """
    table_path = f"{output}/{spec.name}_records"
    status = col("record_status")
    if "record_status" in (*pages_df.columns, *spec.schema().names):
        raise ValueError("The name record_status is taken by the table's partitions.")
    status_expr = when(col("failed_field").isNull(), "kept").otherwise("rejected")
    records_df = extract_records(repartition_if_small(pages_df), spec, html).withColumn(
        "record_status", status_expr
    )
    records_df.write.partitionBy("record_status").parquet(table_path)

    stored_df = pages_df.sparkSession.read.schema(records_df.schema).parquet(table_path)
    valid_df, rejected_df = (
        stored_df.filter(status == value).drop("record_status")
        for value in ("kept", "rejected")
    )
    return ExtractedRecords(valid_df.drop("failed_field"), rejected_df)
