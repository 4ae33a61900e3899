"""Filing attributes derived from the plan year."""

from claimlens.parameters import EXPERIENCE_LAG_YEARS


def experience_year(plan_year: str = "plan_year") -> str:
    """Return the claims year that the filing covers."""
    return f"{plan_year} - {EXPERIENCE_LAG_YEARS}"


def schema_generation(plan_year: str = "plan_year") -> str:
    """Return the schema generation: totals only through 2023, a network split in 2024, renamed headers after that."""
    return f"CASE WHEN {plan_year} <= 2023 THEN 'GEN1' WHEN {plan_year} = 2024 THEN 'GEN2' ELSE 'GEN3' END"
