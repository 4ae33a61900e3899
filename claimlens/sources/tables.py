"""The Parquet input tables and their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from claimlens.fields import MEASURES, TEXT_FIELDS
from claimlens.parameters import ASSUMPTIONS


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema fragment for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


FINDING_SCHEMA = (
    "dq_id string, severity string, plan_year string, field string, finding string, treatment string, "
    "rows_affected bigint"
)

SCHEMAS = {
    "plan_filings": (
        "line_id bigint, source_file string, plan_year int, received_at timestamp_ntz, issuer_id bigint, "
        f"{columns_ddl((*TEXT_FIELDS, *MEASURES), 'string')}"
    ),
    "sheet_rows": "file_id bigint, plan_year int, row_num int, cells array<string>",
    "filing_workbooks": "file_id bigint, file_name string, plan_year int, file_bytes binary",
    "column_map": "schema_generation string, source_column string, canonical_field string",
    "reason_taxonomy": (
        "denial_reason string, root_cause string, owner string, x12_carc_examples string, preventability double, "
        "appealability double, effort_hours double, list_order int"
    ),
    "inpatient_payments": (
        "provider_id bigint, provider_name string, state string, drg_cd string, drg_desc string, "
        "tot_dschrgs double, avg_submtd_chrg double, avg_tot_pymt_amt double"
    ),
    "outpatient_payments": (
        "provider_id bigint, provider_name string, state string, apc_cd string, apc_desc string, "
        "capc_srvcs double, avg_submtd_chrg double, avg_mdcr_alowd_amt double"
    ),
    "physician_payments": (
        "clinician_id bigint, specialty string, state string, tot_benes double, tot_srvcs double, "
        "tot_mdcr_alowd_amt double"
    ),
    "payment_csv_lines": "file_id bigint, setting string, line_num int, line_text string",
    "provider_profiles": "provider_id bigint, provider_name string, state string, beds int, annual_claims bigint",
    "provider_scenarios": (
        "scenario_id bigint, provider_id bigint, submitted_at timestamp_ntz, annual_claims bigint, "
        f"{columns_ddl((assumption.name for assumption in ASSUMPTIONS), 'double')}, note string"
    ),
    "prior_findings": FINDING_SCHEMA,
    "remittance_lines": (
        "remit_id bigint, claim_id bigint, posted_at timestamp_ntz, step string, provider_id bigint, issuer_id bigint, "
        "experience_year int, filed_reason string, allowed_amount double, paid_amount double, "
        "adjustments array<struct<code:string,amount:double>>"
    ),
    "adjustment_codes": "code string, denial_reason string",
}


def table_path(input_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table. The explicit schema skips inference, so no file is opened until the query runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))
