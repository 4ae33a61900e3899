"""Canonical filing columns that every schema generation's headers map to, plus the payment data columns."""

from dataclasses import dataclass

TEXT_FIELDS = (
    "plan_id",
    "state",
    "issuer_name",
    "plan_type",
    "metal_level",
    "product_type",
    "sadp_only",
    "issuer_new_to_exchange",
    "plan_new_or_returning",
    "market",
    "exchange_type",
    "url_claims_policy",
)

# Issuer-level measures are repeated on each of the issuer's rows, so they must never be summed across rows.
ISSUER_MEASURES = (
    "issuer_claims_received_total",
    "issuer_claims_received_in",
    "issuer_claims_received_out",
    "issuer_claims_denied_total",
    "issuer_claims_denied_in",
    "issuer_claims_denied_out",
    "issuer_claims_resubmitted_in",
    "issuer_claims_resubmitted_out",
    "issuer_internal_appeals_filed",
    "issuer_internal_appeals_overturned",
    "issuer_external_appeals_filed",
    "issuer_external_appeals_overturned",
)

PLAN_MEASURES = (
    "plan_claims_received_total",
    "plan_claims_received_in",
    "plan_claims_received_out",
    "plan_claims_denied_total",
    "plan_claims_denied_in",
    "plan_claims_denied_out",
    "plan_claims_resubmitted_in",
    "plan_claims_resubmitted_out",
)

CLASSIFIED_REASONS = (
    "den_referral_required",
    "den_out_of_network",
    "den_service_excluded",
    "den_med_nec_other",
    "den_med_nec_behavioral",
    "den_benefit_limit",
    "den_member_not_covered",
    "den_investigational",
    "den_administrative",
)
UNCLASSIFIED = "den_other"
REASONS = (*CLASSIFIED_REASONS, UNCLASSIFIED)

ENROLLMENT_MEASURES = ("avg_monthly_enrollment", "avg_monthly_disenrollment")

MEASURES = (*ISSUER_MEASURES, *PLAN_MEASURES, *REASONS, *ENROLLMENT_MEASURES)
FLAGS = tuple(f"{measure}_flag" for measure in MEASURES)
CANONICAL_FIELDS = ("issuer_id", *TEXT_FIELDS, *MEASURES)

# Filings never report a resubmitted total; it is always derived as in-network plus out-of-network.
ISSUER_METRICS = (*ISSUER_MEASURES, "issuer_claims_resubmitted_total")

# Sort keys for source row order. Tabular filings have line_id; spreadsheet rows have file_id and row_num.
LINE_POSITION_FIELDS = ("line_id", "file_id", "row_num")

SCHEMA_GENERATIONS = ("GEN1", "GEN2", "GEN3")


@dataclass(frozen=True)
class PaymentFeed:
    """Column mapping for a payment table. ``dollars`` is a mean price if ``dollars_per_unit``, otherwise a total."""

    table: str
    biller: str
    service: str
    volume: str
    dollars: str
    dollars_per_unit: bool = True
    needs_service: bool = False

    @property
    def needed_columns(self) -> tuple[str, ...]:
        """The columns required to price a row."""
        return (
            (self.volume, self.dollars, self.service)
            if self.needs_service
            else (self.volume, self.dollars)
        )


PAYMENT_FEEDS = {
    "inpatient": PaymentFeed(
        "inpatient_payments", "provider_id", "drg_cd", "tot_dschrgs", "avg_tot_pymt_amt"
    ),
    "outpatient_procedural": PaymentFeed(
        "outpatient_payments",
        "provider_id",
        "apc_cd",
        "capc_srvcs",
        "avg_mdcr_alowd_amt",
        needs_service=True,
    ),
    "professional": PaymentFeed(
        "physician_payments",
        "clinician_id",
        "specialty",
        "tot_srvcs",
        "tot_mdcr_alowd_amt",
        dollars_per_unit=False,
    ),
}
