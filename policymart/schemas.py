"""Explicit schemas for the feeds, input tables and fact table. Schemas are never inferred."""

from dataclasses import dataclass

MONEY = "decimal(18,2)"

CUSTOMER = "customer_id"
MONTH = "snapshot_month"
SNAPSHOT_KEY = (CUSTOMER, MONTH)

FLAGS = ("flag_vip", "flag_vph", "flag_tc", "flag_aho", "flag_seg", "flag_sbs")
POLICY_TERMS = ("product_code", "channel_code", "currency", "start_date", "expiry_date")
POLICY_AMOUNTS = ("premium", "sum_insured", "commission")
FACT_AMOUNTS = tuple(f"total_{amount}" for amount in POLICY_AMOUNTS)

# Delimiter and maximum field width for feed files. Fields are never quoted.
FIELD_SEPARATOR = ";"
MAX_FIELD_WIDTH = 50


@dataclass(frozen=True)
class Feed:
    """A monthly source feed, defined by its file name pattern and fields."""

    name: str
    file_pattern: str
    fields: tuple[str, ...]
    amounts: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """The name of the raw table, which holds lines split into fields but not cleansed."""
        return f"{self.name}_feed"

    @property
    def history(self) -> str:
        """The name of the history table, which holds cleansed rows for all months."""
        return f"{self.name}_history"

    @property
    def schema(self) -> str:
        """The raw table's DDL schema: all fields as strings, followed by ingestion metadata."""
        fields = ", ".join(f"{field} string" for field in self.fields)
        return f"{fields}, file_name string, line_no bigint, arrived_at timestamp"

    @property
    def history_schema(self) -> str:
        """The history table's DDL schema: amounts as decimals and other fields as strings."""
        return ", ".join(
            f"{field} {MONEY if field in self.amounts else 'string'}"
            for field in self.fields
        )


CUSTOMER_FEED = Feed(
    name="customer",
    file_pattern="BD_CLIENTE*.csv",
    fields=(
        CUSTOMER,
        "agency_code",
        "segment_code",
        MONTH,
        "sex",
        "age",
        "geo_code",
        "income",
        "status_code",
        "signup_date",
    ),
    amounts=("income",),
)
POLICY_FEED = Feed(
    name="policy",
    file_pattern="BD_TB_SEGURO*.csv",
    fields=(*SNAPSHOT_KEY, *POLICY_TERMS, *POLICY_AMOUNTS),
    amounts=POLICY_AMOUNTS,
)
FLAG_FEED = Feed(
    name="flag",
    file_pattern="TB_PRODUCTOS_FINANCIEROS*.csv",
    fields=(*SNAPSHOT_KEY, *FLAGS),
)
FEEDS = (CUSTOMER_FEED, POLICY_FEED, FLAG_FEED)

FACT_TABLE = "fact"
FACT_COLUMNS = (
    *CUSTOMER_FEED.fields,
    "age_band_id",
    "income_band_id",
    *POLICY_TERMS,
    *FACT_AMOUNTS,
    *FLAGS,
)

MASTER_SCHEMAS = {
    "agency_master": "agency_code string, agency_name string",
    "segment_master": "segment_code string, segment_name string, segment_group string",
    "district_master": "geo_code string, department string, province string, district string",
    "product_master": "product_code string, product_name string",
}

# Table name suffix for the next full snapshot of a master table.
NEXT_MASTER_SUFFIX = "_next"

INPUT_SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS},
    **{feed.history: feed.history_schema for feed in FEEDS},
    "landing_lines": "file_path string, line_no bigint, line_text string",
    **MASTER_SCHEMAS,
    **{
        master + NEXT_MASTER_SUFFIX: schema for master, schema in MASTER_SCHEMAS.items()
    },
}
