"""Default column map and denial reason taxonomy, used when no custom table is provided."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimlens.functions.sql import text
from claimlens.sources.tables import SCHEMAS

# Public filing template headers, including their misspellings, mapped to canonical field names.
_COMMON_HEADERS = {
    "State": "state",
    "Issuer_Name": "issuer_name",
    "Issuer_ID": "issuer_id",
    "Plan_ID": "plan_id",
    "Plan_Type": "plan_type",
    "Metal_Level": "metal_level",
    "URL_Claims_Payment_Policies": "url_claims_policy",
    "Issuer_Internal_Appeals_Filed": "issuer_internal_appeals_filed",
    "Issuer_Number_Internal_Appeals_Overturned": "issuer_internal_appeals_overturned",
    "Issuer_External_Appeals_Filed": "issuer_external_appeals_filed",
    "Issuer_Number_External_Appeals_Overturned": "issuer_external_appeals_overturned",
    "Plan_Number_Claims_Denied_Referral_Required": "den_referral_required",
    "Plan_Number_Claims_Denied_Due_To_Out_Of_Network": "den_out_of_network",
    "Plan_Number_Claims_Denied_Services_Excluded": "den_service_excluded",
    "Plan_Number_Claims_Denied_Not_Medically_Necessary_Behavioral_Health_Only": "den_med_nec_behavioral",
    "Plan_Number_Claims_Denied_Due_To_Enrolle_Benefit_Limit_Reached": "den_benefit_limit",
    "Plan_Number_Claims_Denied_Due_To_Member_Not_Covered": "den_member_not_covered",
    "Plan_Number_Claims_Denied_Due_To_Investigational_Experimental_Cosmetic_Proceduce": "den_investigational",
    "Plan_Number_Claims_Denied_Due_To_Administrative_Reason": "den_administrative",
    "Plan_Number_Claims_Denied_Other": "den_other",
}
_GEN1_ONLY_HEADERS = {
    "SADP_Only?": "sadp_only",
    "QHP/SADP": "product_type",
    "Is_Issuer_New_to_Exchange? (Yes_or_No)": "issuer_new_to_exchange",
    "Issuer_Claims_Received": "issuer_claims_received_total",
    "Issuer_Claims_Denials": "issuer_claims_denied_total",
    "Plan_Number_Claims_Received": "plan_claims_received_total",
    "Plan_Number_Claims_Denied": "plan_claims_denied_total",
}
_GEN1_GEN2_HEADERS = {
    "Plan_Number_Claims_Denied_Not_Medically_Necessary_Excl_Behavioral_Health": "den_med_nec_other",
    "Enrollment_Data": "avg_monthly_enrollment",
    "Disenrollment_Data": "avg_monthly_disenrollment",
}
_GEN2_ONLY_HEADERS = {
    "New_or_Returning_Plan": "plan_new_or_returning",
    'Issuer_Claims_Denied_Out_of_Network"': "issuer_claims_denied_out",
}
_GEN2_GEN3_HEADERS = {
    "SADP_Only": "sadp_only",
    "QHP or SADP?": "product_type",
    "Is_Issuer_New_to_Exchange?(Yes_or_No)": "issuer_new_to_exchange",
    "Issuer_Claims_Received_In_Network": "issuer_claims_received_in",
    "Issuer_Claims_Received_Out_of_Network": "issuer_claims_received_out",
    "Issuer_Claims_Denied_In_Network": "issuer_claims_denied_in",
    "Issuer_Claims_Denied_Out_of_Network": "issuer_claims_denied_out",
    "Issuer_Claims_Resubmitted_In_Network": "issuer_claims_resubmitted_in",
    "Issuer_Claims_Resubmitted_Out_of_Network": "issuer_claims_resubmitted_out",
    "Plan_Number_Claims_Received_In_Network": "plan_claims_received_in",
    "Plan_Number_Claims_Received_Out_of_Network": "plan_claims_received_out",
    "Plan_Number_Claims_Denied_In_Network": "plan_claims_denied_in",
    "Plan_Number_Claims_Denied_Out_of_Network": "plan_claims_denied_out",
    "Plan_Number_Claims_Resubmitted_In_Network": "plan_claims_resubmitted_in",
    "Plan_Number_Claims_Resubmitted_Out_of_Network": "plan_claims_resubmitted_out",
}
_GEN3_ONLY_HEADERS = {
    "Individual/SHOP": "market",
    "Exchange_Type": "exchange_type",
    "Plan_Number_Claims_Denied_Not_Medically_Necessary_Excluding_Behavioral_Health": "den_med_nec_other",
    "Average Monthly Enrollment": "avg_monthly_enrollment",
    "Average Monthly Disenrollment": "avg_monthly_disenrollment",
}
_HEADERS_BY_GENERATION = {
    "GEN1": (_COMMON_HEADERS, _GEN1_ONLY_HEADERS, _GEN1_GEN2_HEADERS),
    "GEN2": (
        _COMMON_HEADERS,
        _GEN1_GEN2_HEADERS,
        _GEN2_ONLY_HEADERS,
        _GEN2_GEN3_HEADERS,
    ),
    "GEN3": (_COMMON_HEADERS, _GEN2_GEN3_HEADERS, _GEN3_ONLY_HEADERS),
}

# Entries of (schema generation, header, canonical field).
COLUMN_MAP = tuple(
    (generation, header, field)
    for generation, groups in _HEADERS_BY_GENERATION.items()
    for headers in groups
    for header, field in headers.items()
)

# Header variants used by filers but missing from the column map. Each applies to one schema generation only: the
# first is a denial reason in GEN1, but the out-of-network total in later templates.
HEADER_ALIASES = (
    ("GEN1", "Plan_Number_Claims_Denied_Out_of_Network", "den_out_of_network"),
    ("GEN1", "Average Monthly Enrollment", "avg_monthly_enrollment"),
    (
        "GEN2",
        "Plan_Number_Claims_Denied_Not_Medically_Necessary_Excluding_Behavioral_Health",
        "den_med_nec_other",
    ),
)

# Default taxonomy, in display order. Entries of (denial reason, root cause, owner, sample adjustment reason codes,
# preventable share, appealable share, hours per appeal).
TAXONOMY = (
    (
        "den_referral_required",
        "Front-End: Authorization & Referral",
        "Patient Access",
        "CARC 15, 197",
        0.85,
        0.55,
        1.0,
    ),
    (
        "den_out_of_network",
        "Front-End: Eligibility & Network Verification",
        "Patient Access",
        "CARC 242, 243",
        0.70,
        0.30,
        1.5,
    ),
    (
        "den_member_not_covered",
        "Front-End: Eligibility & Network Verification",
        "Patient Access",
        "CARC 27, 31",
        0.90,
        0.25,
        0.5,
    ),
    (
        "den_med_nec_other",
        "Clinical: Medical Necessity",
        "Clinical Documentation Improvement",
        "CARC 50, 55",
        0.45,
        0.75,
        3.0,
    ),
    (
        "den_med_nec_behavioral",
        "Clinical: Medical Necessity (Behavioral Health)",
        "Clinical Documentation Improvement",
        "CARC 50",
        0.40,
        0.80,
        3.5,
    ),
    (
        "den_investigational",
        "Clinical: Coverage Policy",
        "Utilization Management",
        "CARC 55, 57",
        0.35,
        0.60,
        4.0,
    ),
    (
        "den_administrative",
        "Mid-Cycle: Coding & Claim Submission",
        "HIM / Coding",
        "CARC 16, 4, 11",
        0.80,
        0.70,
        0.75,
    ),
    (
        "den_service_excluded",
        "Benefit Design: Contractual Exclusion",
        "Contracting / Benefits",
        "CARC 96, 204",
        0.25,
        0.15,
        2.0,
    ),
    (
        "den_benefit_limit",
        "Benefit Design: Benefit Maximum Reached",
        "Contracting / Benefits",
        "CARC 119, 35",
        0.30,
        0.20,
        1.0,
    ),
    ("den_other", "Unclassified", "Revenue Integrity", "n/a", 0.40, 0.40, 2.0),
)


def default_column_map(spark: SparkSession) -> DataFrame:
    """Return ``COLUMN_MAP`` as a DataFrame with the ``column_map`` schema."""
    return _create_inline_table(spark, "column_map", COLUMN_MAP)


def default_taxonomy(spark: SparkSession) -> DataFrame:
    """Return ``TAXONOMY`` as a DataFrame with the ``reason_taxonomy`` schema."""
    return _create_inline_table(
        spark,
        "reason_taxonomy",
        [(*entry, sort_order) for sort_order, entry in enumerate(TAXONOMY, start=1)],
    )


def _create_inline_table(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence[str | float]]
) -> DataFrame:
    """Build a DataFrame from a VALUES clause, which gives the planner a known size, unlike a parallelized list."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    values = (
        ", ".join(
            text(value) if isinstance(value, str) else str(value) for value in row
        )
        for row in rows
    )
    return spark.sql(f"VALUES ({'), ('.join(values)})").toDF(*schema.names).to(schema)
