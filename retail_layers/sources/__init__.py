"""Sources and sinks: table contracts, Parquet and JSON Lines readers, writers."""

from retail_layers.sources.tables import (
    CONTACT_CONSENTS, CORRECTED, CUSTOMER_SOURCES, LEGACY, ORDER_RECEIPTS, PURCHASE_ORDERS,
    RAW_SOURCES, RECEIPT_LINES, RECEIPTS, SALES_SOURCES, SHOPPER_ADDRESSES, SHOPPERS,
    ContractError, TableSpec, read_source, read_table, require_columns, table_path, write_table,
)

__all__ = [
    "CONTACT_CONSENTS", "CORRECTED", "CUSTOMER_SOURCES", "LEGACY", "ORDER_RECEIPTS",
    "PURCHASE_ORDERS", "RAW_SOURCES", "RECEIPT_LINES", "RECEIPTS", "SALES_SOURCES",
    "SHOPPER_ADDRESSES", "SHOPPERS", "ContractError", "TableSpec", "read_source", "read_table",
    "require_columns", "table_path", "write_table",
]
