"""Declared schemas, readers for the raw tables and versioned table publishing."""

from ledgerwell.sources.readers import (
    read_account_updates,
    read_demand_readings,
    read_loan_accounts,
    read_prod_readings,
    table_path,
)
from ledgerwell.sources.releases import Release, read_released, released_tables
from ledgerwell.sources.schemas import (
    ACCOUNT_UPDATES_SCHEMA,
    DEMAND_READINGS_SCHEMA,
    LOAN_ACCOUNTS_SCHEMA,
    PROD_READINGS_SCHEMA,
    TYPED_ACCOUNTS_SCHEMA,
)
from ledgerwell.sources.tables import publish_table, read_published, latest_version

__all__ = [
    "ACCOUNT_UPDATES_SCHEMA",
    "DEMAND_READINGS_SCHEMA",
    "LOAN_ACCOUNTS_SCHEMA",
    "PROD_READINGS_SCHEMA",
    "TYPED_ACCOUNTS_SCHEMA",
    "Release",
    "read_account_updates",
    "read_released",
    "released_tables",
    "read_demand_readings",
    "read_loan_accounts",
    "read_prod_readings",
    "table_path",
    "publish_table",
    "read_published",
    "latest_version",
]
