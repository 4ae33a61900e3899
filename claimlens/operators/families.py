"""Group issuers into corporate families. An insurer files under many issuer ids that share a claims policy site."""

from pyspark.sql import DataFrame

from claimlens.functions.rates import safe_divide, sum_or_zero
from claimlens.functions.sql import aggregate_by, filter_without_pushdown
from claimlens.functions.strings import url_host
from claimlens.operators.components import with_component
from claimlens.operators.skew import with_group_aggregates
from claimlens.storage import materialize


def with_family(issuers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``family_id``: the lowest issuer id in the connected component of issuers linked by shared URL hosts."""
    urls = lines.select("issuer_id", "url_claims_policy").distinct()
    hosts = urls.selectExpr("issuer_id", f"{url_host('url_claims_policy')} AS host")
    return with_component(
        issuers,
        filter_without_pushdown(hosts, "contains(host, '.')"),
        "issuer_id",
        "host",
        "family_id",
    )


def build_issuer_families(issuers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per issuer with its family's id, size and denial rate across all years."""
    issuer_totals = aggregate_by(
        issuers,
        ["issuer_id"],
        received=sum_or_zero("issuer_claims_received_total"),
        denied=sum_or_zero("issuer_claims_denied_total"),
    )
    return with_group_aggregates(
        materialize(with_family(issuer_totals, lines)),
        ["family_id"],
        "issuer_id",
        family_size="count(*)",
        family_denial_rate=safe_divide("sum(denied)", "sum(received)"),
    ).select("issuer_id", "family_id", "family_size", "family_denial_rate")
