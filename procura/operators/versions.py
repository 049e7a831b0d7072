"""Cleaning of repeated rows and superseded versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from procura.operators.ranking import latest_per_key


# What identifies a row of the tables in which exact copies of rows occur.
ROW_KEYS = {"po_headers": ["po_number"], "po_lines": ["po_number", "line_number"],
            "inspections": ["inspection_id"], "bom_lines": ["bom_line_id"]}


def distinct_rows(df: DataFrame, table: str | None = None) -> DataFrame:
    """Exact repeated rows count once.

    In a named ``table``, rows with equal keys are copies, so only the key is compared
    and columns that nobody asks for are not read.
    """
    return df.dropDuplicates(ROW_KEYS[table] if table else None)


def current_shipments(shipments: DataFrame) -> DataFrame:
    """Each shipment_id's record with the latest recorded_at."""
    return latest_per_key(shipments, ["shipment_id"], "recorded_at")


def current_suppliers(suppliers: DataFrame) -> DataFrame:
    """Each supplier_id's row with the greatest updated_at."""
    return latest_per_key(suppliers, ["supplier_id"], "updated_at")
