"""Bitwise-reproducible sums of doubles, independent of row order and partitioning.

Floating-point addition rounds, so a plain sum depends on task completion order, and a price near half a cent can
round differently between runs. Instead, each value is assigned to a magnitude *band* and scaled to an integer in that
band's unit. Integer sums are exact in any order. Only a group's few per-band sums are then added as doubles, in sorted
order. Unlike decimals, this works across the full range of a double.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimlens.functions.cells import finite_or_null
from claimlens.functions.sql import with_columns, double, aggregate_by

# A band spans _BAND_BITS powers of two. With a double's 53-bit mantissa, its scaled values fit in a BIGINT.
_BAND_BITS, _MANTISSA_BITS = 8, 53

# Each value is split into three limbs of _LIMB_BITS bits, whose sums can't overflow below 2 ** 42 rows per band.
_LIMB_BITS, _LIMBS = 21, 3


@dataclass(frozen=True)
class ExactSums:
    """Two-phase sums of the given columns: :meth:`parts` computes partial sums and :meth:`total` combines them."""

    columns: tuple[str, ...]

    def parts(self, df: DataFrame, by: Sequence[str], /, **counts: str) -> DataFrame:
        """Compute partial sums and any ``counts`` per group and band. Uses one aggregation, so it supports streaming."""
        band_exprs, scaled_exprs, sum_exprs = {}, {}, {}
        for column in self.columns:
            band_column = f"{column}_band"
            scaled_column = f"{column}_whole"
            band_exprs[band_column] = (
                f"int(floor(log2(abs({finite_or_null(column)})) / {_BAND_BITS}))"
            )
            scaled_exprs[scaled_column] = (
                f"bigint({_scale_expr(column, f'-{band_column}', _MANTISSA_BITS)})"
            )
            for limb in range(_LIMBS):
                # The most significant limb carries the sign.
                mask = -1 if limb == _LIMBS - 1 else 2**_LIMB_BITS - 1
                sum_exprs[f"{column}_limb{limb}"] = (
                    f"sum(shiftright({scaled_column}, {limb * _LIMB_BITS}) & {mask})"
                )
            # Zero, infinities and NaN have no band, but their sum is already order-independent.
            sum_exprs[f"{column}_unbanded"] = (
                f"sum(IF({band_column} IS NULL, {column}, NULL))"
            )
        return aggregate_by(
            with_columns(with_columns(df, **band_exprs), **scaled_exprs),
            [*by, *band_exprs],
            **sum_exprs,
            **counts,
        )

    def regrouped(
        self, partial_sums: DataFrame, by: Sequence[str], counts: Sequence[str] = ()
    ) -> DataFrame:
        """Roll up partial sums to coarser groups, with the same result as computing them from the source rows."""
        suffixes = [*(f"limb{limb}" for limb in range(_LIMBS)), "unbanded"]
        sum_columns = [
            *(f"{column}_{suffix}" for column in self.columns for suffix in suffixes),
            *counts,
        ]
        band_columns = [f"{column}_band" for column in self.columns]
        return aggregate_by(
            partial_sums,
            [*by, *band_columns],
            **{name: f"sum({name})" for name in sum_columns},
        )

    def total(self, column: str, condition: str = "true") -> str:
        """Build the aggregate expression that combines a column's partial sums. It is null for groups with no values."""
        limbs = [
            f"{column}_limb{limb} * {double(2 ** (limb * _LIMB_BITS))}"
            for limb in range(_LIMBS)
        ]
        scaled_sum = " + ".join(reversed(limbs))
        partial_sum = f"coalesce({_scale_expr(f'({scaled_sum})', f'{column}_band', -_MANTISSA_BITS)}, {column}_unbanded)"
        sorted_sums = f"sort_array(collect_list(IF({condition}, {partial_sum}, NULL)))"
        return f"aggregate({sorted_sums}, double(NULL), (so_far, part) -> coalesce(so_far + part, part))"


def _scale_expr(value: str, bands: str, extra_bits: int) -> str:
    """Scale a value by a power of two, applied in two halves because the full factor may not fit in a double."""
    half_scale = f"pow(2D, {_BAND_BITS // 2} * {bands})"
    return f"{value} * {half_scale} * {double(2.0**extra_bits)} * {half_scale}"
