"""Build the nested document of headline metrics for the executive summary."""

from pyspark.sql import DataFrame

from claimlens.fields import UNCLASSIFIED
from claimlens.functions.sql import double, alias_exprs, named_struct, text
from claimlens.operators import funnel
from claimlens.operators.valuation import CALIBRATION_COLUMNS
from claimlens.parameters import Assumptions

TOP_REASONS = 3


def build_headline_document(
    *,
    calibrated: DataFrame,
    vintage: DataFrame,
    yearly: DataFrame,
    mix: DataFrame,
    opportunity: DataFrame,
    outcomes: DataFrame,
    assumptions: Assumptions,
) -> DataFrame:
    """Return one row with ten nested sections for a valuation case, or no rows if there are no filings.

    ``calibrated`` is the case's rate basis with its calibration, ``opportunity`` is its summary and ``outcomes`` is its
    sensitivity range. The pooled rates are shown alongside the model rates because the two are easily confused.
    """
    top_reasons_expr = (
        f"slice(sort_array(collect_list(IF(denial_reason = '{UNCLASSIFIED}', NULL, "
        f"struct(-denials_observed, denial_reason, share_of_denials)))), 1, {TOP_REASONS})"
    )
    reason_mix = mix.selectExpr(
        f"max(IF(denial_reason = '{UNCLASSIFIED}', share_of_denials, NULL)) AS unclassified_share",
        "max(basis_plan_years) AS basis_plan_years",
        f"transform({top_reasons_expr}, r -> {named_struct(denial_reason='r.denial_reason', share_of_denials='r.share_of_denials')}) "
        "AS top_classified",
    )
    sources = {
        "data_vintage": vintage,
        "pooled": funnel.pool_years(yearly),
        "reason_mix": reason_mix,
        "opportunity": opportunity,
        "outcomes": outcomes,
    }
    combined = calibrated.select(
        "*",
        *(
            df.selectExpr("struct(*)").scalar().alias(name)
            for name, df in sources.items()
        ),
    )

    def build_section_expr(source: str, *fields: str, **extra_fields: str) -> str:
        return named_struct(
            **extra_fields, **{field: f"{source}.{field}" for field in fields}
        )

    model_rates = {rate: rate for rate in funnel.MODEL_RATES}
    pooled_rates = ("denial_rate", "appeal_rate", "overturn_rate")
    sections = {
        "data_vintage": "data_vintage",
        "national_all_years": build_section_expr(
            "pooled",
            "claims_received",
            "claims_denied",
            *pooled_rates,
            "denials_never_appealed",
            "share_never_appealed",
        ),
        "resubmission_pooled": build_section_expr(
            "pooled",
            "reporting_years",
            "claims_resubmitted",
            "denied_in_reporting_years",
            "resubmission_rate",
        ),
        "latest_year": named_struct(experience_year="rate_basis_year", **model_rates),
        "reason_mix": "reason_mix",
        "rate_basis": named_struct(
            basis_year="rate_basis_year",
            model_rates=named_struct(**model_rates),
            pooled_rates_for_contrast=build_section_expr("pooled", *pooled_rates),
        ),
        "provider_opportunity": build_section_expr(
            "opportunity",
            *opportunity.columns,
            annual_claims="annual_claims",
            write_off_share="write_off_share",
        ),
        "sensitivity": build_section_expr(
            "outcomes", "range_low", "range_high", "most_sensitive_assumption"
        ),
        "calibration": f"struct({', '.join(CALIBRATION_COLUMNS)})",
        "assumptions": named_struct(
            **{
                a.name: named_struct(
                    value=double(a.base),
                    low=double(a.low),
                    high=double(a.high),
                    source=text(a.source),
                )
                for a in assumptions
            }
        ),
    }
    return combined.selectExpr(*alias_exprs(sections))
