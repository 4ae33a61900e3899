"""Estimate claim value: derive Medicare unit prices from payment data, scale them to commercial claims and blend them."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from claimlens.fields import PAYMENT_FEEDS
from claimlens.functions.cells import finite_or_null
from claimlens.functions.rates import safe_divide, sum_or_zero
from claimlens.functions.sql import (
    case_when,
    with_columns,
    double,
    explode_rows,
    alias_exprs,
    named_struct,
    aggregate_by,
    text,
)
from claimlens.functions.strings import clean_code, or_unknown
from claimlens.operators.skew import cross_join_small_table
from claimlens.operators.sums import ExactSums
from claimlens.parameters import CARE_SETTINGS, CLAIM_VALUE_BOUNDS, CareSetting
from claimlens.storage import materialize

_SUMS = ExactSums(("volume", "amount"))
_COUNTS = {"filed_rows": "count(*)", "source_rows": "count(volume)"}


def union_payment_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the payment tables, keyed by setting, into a common schema. Rows that can't be priced have null ``volume``."""
    normalized_tables = []
    for setting, table in tables.items():
        feed = PAYMENT_FEEDS[setting]
        required_values = [
            column if column == feed.service else finite_or_null(column)
            for column in feed.needed_columns
        ]
        is_valid = " AND ".join(f"{value} IS NOT NULL" for value in required_values)
        metrics = {
            "volume": feed.volume,
            "price": (
                feed.dollars
                if feed.dollars_per_unit
                else safe_divide(feed.dollars, feed.volume)
            ),
            "amount": (
                f"{feed.volume} * {feed.dollars}"
                if feed.dollars_per_unit
                else feed.dollars
            ),
        }
        columns = {
            "setting": text(setting),
            "biller_id": feed.biller,
            "service": feed.service,
            "state": clean_code("state"),
            **{name: f"IF({is_valid}, {expr}, NULL)" for name, expr in metrics.items()},
        }
        normalized_tables.append(table.selectExpr(*alias_exprs(columns)))
    return reduce(DataFrame.unionByName, normalized_tables)


def usable_payments(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows of :func:`union_payment_tables` that can be priced. Also supports streaming DataFrames."""
    return union_payment_tables(tables).filter("volume IS NOT NULL")


def compute_price_subtotals(
    payments: DataFrame, by: Sequence[str] = ("setting",)
) -> DataFrame:
    """Compute exact subtotals, a few rows per group, so that derived prices are bit-for-bit reproducible."""
    return _SUMS.parts(payments, by, **_COUNTS)


def unit_values(parts: DataFrame, by: Sequence[str] = ("setting",)) -> DataFrame:
    """Aggregate :func:`compute_price_subtotals` into a volume-weighted unit price and row, unit and dollar totals per group."""
    units = _SUMS.total("volume")
    amount = _SUMS.total("amount")
    totals = aggregate_by(
        parts,
        by,
        source_rows="sum(source_rows)",
        observed_units=units,
        total_amount=amount,
    )
    return with_columns(
        totals, unit_value=safe_divide("total_amount", "observed_units")
    )


def compute_feed_totals(payments: DataFrame) -> DataFrame:
    """Return one row with each feed's ``filed_`` and priced ``rows_`` counts, ``units_``, ``amount_`` and ``unit_`` price."""
    return _pivot_by_setting(compute_price_subtotals(payments))


def payment_reconciliation(totals: DataFrame) -> DataFrame:
    """Return each table's total and priced row counts, given :func:`compute_feed_totals` of the unfiltered payments."""
    return totals.selectExpr(
        explode_rows(
            {
                "source_table": text(feed.table),
                "source_rows": f"filed_{setting}",
                "kept_rows": f"rows_{setting}",
            }
            for setting, feed in PAYMENT_FEEDS.items()
        )
    )


def claim_value_derivation(
    totals: DataFrame, settings: Sequence[CareSetting] = CARE_SETTINGS
) -> DataFrame:
    """Derive the claim value step by step from :func:`compute_feed_totals`: one row per setting, plus ``BLENDED``."""
    setting_rows = [
        {
            "setting": text(setting.name),
            "source_table": text(PAYMENT_FEEDS[setting.priced_from].table),
            "source_rows": f"rows_{setting.priced_from}",
            "observed_units": f"units_{setting.priced_from}",
            "unit": text(setting.unit),
            "uplift": double(setting.uplift),
            "medicare_allowed_per_unit": _unit_price_expr(setting),
            "units_per_claim": double(setting.units_per_claim),
            "medicare_allowed_per_claim": f"{_unit_price_expr(setting)} * {double(setting.units_per_claim)}",
            "commercial_multiplier": double(setting.commercial_multiplier),
            "commercial_allowed_per_claim": _commercial_value_expr(setting),
            "claim_mix_share": double(setting.claim_mix_share),
            "weighted_contribution": _blended_value_expr([setting]),
        }
        for setting in settings
    ]
    blended_row = dict.fromkeys(setting_rows[0], "NULL") | {
        "setting": "'BLENDED'",
        "commercial_allowed_per_claim": _blended_value_expr(settings),
        "claim_mix_share": "1D",
        "weighted_contribution": _blended_value_expr(settings),
    }
    return totals.selectExpr(explode_rows([*setting_rows, blended_row]))


def build_claim_value_document(
    totals: DataFrame, settings: Sequence[CareSetting] = CARE_SETTINGS
) -> DataFrame:
    """Build one nested row from :func:`compute_feed_totals`, with the claim value rounded to the cent.

    The claim value is null if any setting has no price.
    """
    low, high = (
        f"round({_blended_value_expr(settings)} * {double(factor)}, 2)"
        for factor in CLAIM_VALUE_BOUNDS
    )
    parameters = {
        parameter: named_struct(
            **{
                setting.name: double(getattr(setting, parameter))
                for setting in settings
            }
        )
        for parameter in (
            "units_per_claim",
            "commercial_multiplier",
            "claim_mix_share",
            "uplift",
        )
    }
    document = {
        "claim_value": f"round({_blended_value_expr(settings)}, 2)",
        "claim_value_low": low,
        "claim_value_high": high,
        "unit_values": named_struct(
            **{
                setting.name: f"round({_unit_price_expr(setting)}, 2)"
                for setting in settings
            }
        ),
        "source_rows": named_struct(
            **{setting.name: f"rows_{setting.priced_from}" for setting in settings}
        ),
        "distinct_source_rows": " + ".join(
            f"rows_{setting}" for setting in PAYMENT_FEEDS
        ),
        "parameters": named_struct(**parameters),
    }
    return totals.selectExpr(*alias_exprs(document))


def compute_price_scope(outpatient: DataFrame) -> DataFrame:
    """Summarize the outpatient table's price coverage in one row, listing the procedure groups with no priced rows."""
    subtotals = materialize(
        compute_price_subtotals(
            union_payment_tables({"outpatient_procedural": outpatient}), ["service"]
        )
    )
    coverage = aggregate_by(
        aggregate_by(
            subtotals,
            ["service"],
            all_rows="sum(filed_rows)",
            with_price="sum(source_rows)",
        ),
        source_rows=sum_or_zero("all_rows"),
        priced_rows=sum_or_zero("with_price"),
        apc_groups="count(service)",
        priced_apc_groups="count_if(with_price > 0)",
        unpriced_codes="array_join(sort_array(collect_list(IF(with_price = 0, service, NULL))), ',')",
    )
    overall = unit_values(_SUMS.regrouped(subtotals, (), _COUNTS), by=())
    return coverage.select(
        "*", overall.select("unit_value").scalar().alias("mean_price")
    )


def compute_service_unit_prices(payments: DataFrame) -> DataFrame:
    """Compute the unit price and share of its setting's dollars for each diagnosis group, procedure group and specialty."""
    labelled = with_columns(payments, service=or_unknown("service"))
    keys = ["setting", "service"]
    subtotals = materialize(compute_price_subtotals(labelled, keys))
    services = unit_values(subtotals, keys).join(
        aggregate_by(labelled, keys, billers="count(DISTINCT biller_id)"), keys
    )
    amounts = {setting: f"amount_{setting}" for setting in PAYMENT_FEEDS}
    totals = _pivot_by_setting(_SUMS.regrouped(subtotals, ["setting"], _COUNTS)).select(
        *amounts.values()
    )
    return cross_join_small_table(services, totals).selectExpr(
        *keys,
        "source_rows",
        "billers",
        "observed_units",
        "total_amount",
        "unit_value",
        f"{safe_divide('total_amount', case_when('setting', amounts))} AS amount_share",
    )


def state_claim_values(
    payments: DataFrame, settings: Sequence[CareSetting] = CARE_SETTINGS
) -> DataFrame:
    """Compute the blended claim value per state, falling back to the national price for settings with no state price."""
    price_columns = [f"unit_{setting}" for setting in PAYMENT_FEEDS]
    subtotals = materialize(compute_price_subtotals(payments, ["state", "setting"]))
    national = _pivot_by_setting(
        _SUMS.regrouped(subtotals, ["setting"], _COUNTS)
    ).selectExpr(
        *(f"{column} AS national_{column}" for column in price_columns),
        f"{_blended_value_expr(settings)} AS national_value",
    )
    states = cross_join_small_table(
        _pivot_by_setting(subtotals.filter("state IS NOT NULL"), ["state"]), national
    ).selectExpr(
        "state",
        *(
            f"coalesce({column}, national_{column}) AS {column}"
            for column in price_columns
        ),
        f"{' + '.join(f'int({column} IS NULL)' for column in price_columns)} AS borrowed_settings",
        "national_value",
    )
    claim_values = with_columns(
        states,
        claim_value=_blended_value_expr(settings),
        price_index=safe_divide("claim_value", "national_value"),
    )
    return claim_values.drop("national_value")


def _pivot_by_setting(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot per-setting subtotals into one row per group, with the columns of :func:`compute_feed_totals`."""
    totals = {}
    for setting in PAYMENT_FEEDS:
        setting_filter = f"setting = {text(setting)}"
        totals |= {
            f"filed_{setting}": sum_or_zero(f"IF({setting_filter}, filed_rows, NULL)"),
            f"rows_{setting}": sum_or_zero(f"IF({setting_filter}, source_rows, NULL)"),
            f"units_{setting}": f"coalesce({_SUMS.total('volume', setting_filter)}, 0D)",
            f"amount_{setting}": _SUMS.total("amount", setting_filter),
        }
    prices = {
        f"unit_{setting}": safe_divide(f"amount_{setting}", f"units_{setting}")
        for setting in PAYMENT_FEEDS
    }
    return with_columns(aggregate_by(parts, by, **totals), **prices)


def _unit_price_expr(setting: CareSetting) -> str:
    return f"unit_{setting.priced_from} * {double(setting.uplift)}"


def _commercial_value_expr(setting: CareSetting) -> str:
    return f"{_unit_price_expr(setting)} * {double(setting.units_per_claim)} * {double(setting.commercial_multiplier)}"


def _blended_value_expr(settings: Sequence[CareSetting]) -> str:
    return f"({' + '.join(f'{_commercial_value_expr(setting)} * {double(setting.claim_mix_share)}' for setting in settings)})"
