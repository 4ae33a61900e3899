"""Prune fact table scans using dimension filters.

Filters are evaluated on the dimensions first. A filter matching few keys, such as any year, state or reason filter,
is pushed down to the fact scan as an IN list, enabling year partition pruning and Parquet data skipping. Only filters
matching many keys need a join. In a published star schema, the plan dimension uses a bucketed join.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimlens.functions.sql import aggregate_by, filter_without_pushdown
from claimlens.operators.facts import (
    BUCKET_KEY,
    BUCKETED_TABLE_NAMES,
    DIMENSION_BY_KEY,
    FOREIGN_KEYS,
    StarSchema,
    with_dimensions,
)
from claimlens.parallel import run_concurrently
from claimlens.storage import materialize_table

# Maximum number of keys per dimension to push down as an IN list.
MAX_IN_LIST_KEYS = 1000

_KEY_BY_DIMENSION = {dimension: key for key, dimension in DIMENSION_BY_KEY.items()}

ColumnsByTable = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Selection:
    """A filtered star schema. Each dimension filter is either an IN list (``listed``) or a join (``conditions``)."""

    star: StarSchema
    listed: Mapping[str, tuple[int, ...]]
    conditions: Mapping[str, str]

    @classmethod
    def of(
        cls,
        star: StarSchema,
        where: Mapping[str, str] | None = None,
        max_keys: int = MAX_IN_LIST_KEYS,
    ) -> "Selection":
        """Create a selection from SQL predicates by dimension. Fact rows missing a filtered key never match."""
        if not where:
            return cls(star, {}, {})
        if unknown_dimensions := where.keys() - _KEY_BY_DIMENSION.keys():
            raise ValueError(
                f"There is no {', '.join(sorted(unknown_dimensions))}; filter on {', '.join(_KEY_BY_DIMENSION)}"
            )

        def collect_matching_keys(dimension: str) -> list[int]:
            matches = (
                _resolve_table(star, dimension)
                .filter(where[dimension])
                .select(_KEY_BY_DIMENSION[dimension])
            )
            return [key for (key,) in matches.limit(max_keys + 1).collect()]

        matching_keys = run_concurrently(
            star["dim_date"].sparkSession,
            *(partial(collect_matching_keys, name) for name in where),
        )
        in_lists = {
            name: tuple(sorted(set(keys)))
            for name, keys in zip(where, matching_keys)
            if len(keys) <= max_keys
        }
        return cls(
            star,
            in_lists,
            {
                name: condition
                for name, condition in where.items()
                if name not in in_lists
            },
        )

    def lifted(
        self, dimension: str, replacement_keys: Iterable[int] | None = None
    ) -> "Selection":
        """Return a copy with the filter on ``dimension`` removed, or replaced by ``replacement_keys`` if given."""
        in_lists = {
            name: keys for name, keys in self.listed.items() if name != dimension
        }
        if replacement_keys is not None:
            in_lists[dimension] = tuple(sorted(set(replacement_keys)))
        conditions = {
            name: condition
            for name, condition in self.conditions.items()
            if name != dimension
        }
        return replace(self, listed=in_lists, conditions=conditions)

    def rows(self, fact: str, columns: ColumnsByTable) -> DataFrame:
        """Return filtered fact rows with ``columns`` (SQL expressions by dimension) from the fact's dimensions."""
        return self._joined(
            self._scanned(fact, columns), self._still_to_join(fact, columns), columns
        )

    def denial_sums(self, columns: ColumnsByTable) -> DataFrame:
        """Return :meth:`rows` for the denials fact, with ``denials`` summed across otherwise identical rows.

        Rows are pre-aggregated in the scan tasks, so only the totals are joined to the remaining dimensions.
        """
        fact_df = self._scanned("fact_denials", columns)
        join_keys = self._still_to_join("fact_denials", columns)
        attributes = [
            name
            for name in fact_df.columns
            if name not in (*FOREIGN_KEYS["fact_denials"], "denials")
        ]
        totals = aggregate_by(
            fact_df, [*join_keys, *attributes], denials="sum(denials)"
        )
        return self._joined(materialize_table(totals), join_keys, columns)

    def _scanned(self, fact: str, columns: ColumnsByTable) -> DataFrame:
        """Scan a fact, applying the IN lists and plan filter and adding the requested plan columns."""
        fact_df = _resolve_table(self.star, fact)
        for key in FOREIGN_KEYS[fact]:
            if DIMENSION_BY_KEY[key] in self.listed:
                fact_df = fact_df.filter(
                    col(key).isin(list(self.listed[DIMENSION_BY_KEY[key]]))
                )
        if "plan_key" in FOREIGN_KEYS[fact] and self._needs("dim_plan", columns):
            fact_df = self._with_plans(fact_df, columns)
        return fact_df.drop(*BUCKET_KEY[1:])

    def _with_plans(self, fact_df: DataFrame, columns: ColumnsByTable) -> DataFrame:
        if BUCKETED_TABLE_NAMES["dim_plan"] not in self.star:
            return self._joined(fact_df, ["plan_key"], columns)
        plans = _resolve_table(self.star, "dim_plan").filter(
            self.conditions.get("dim_plan", "true")
        )
        join_type = "inner" if "dim_plan" in self.conditions else "left"
        return fact_df.join(
            plans.selectExpr(*BUCKET_KEY, *columns.get("dim_plan", ())),
            list(BUCKET_KEY),
            join_type,
        )

    def _joined(
        self, fact_df: DataFrame, join_keys: Sequence[str], columns: ColumnsByTable
    ) -> DataFrame:
        dimensions, match_flags = {}, []
        for key in join_keys:
            name = DIMENSION_BY_KEY[key]
            dimensions[key] = self.star[name].selectExpr(key, *columns.get(name, ()))
            if name in self.conditions:
                match_flags.append(f"_passes_{name}")
                filtered = self.star[name].filter(self.conditions[name])
                dimensions[key] = filtered.selectExpr(
                    key, *columns.get(name, ()), f"true AS {match_flags[-1]}"
                )
        joined = with_dimensions(fact_df, dimensions) if dimensions else fact_df
        return (
            filter_without_pushdown(joined, " AND ".join(match_flags)).drop(
                *match_flags
            )
            if match_flags
            else joined
        )

    def _still_to_join(self, fact: str, columns: ColumnsByTable) -> list[str]:
        return [
            key
            for key in FOREIGN_KEYS[fact]
            if key != "plan_key" and self._needs(DIMENSION_BY_KEY[key], columns)
        ]

    def _needs(self, dimension: str, columns: ColumnsByTable) -> bool:
        return bool(columns.get(dimension)) or dimension in self.conditions


def _resolve_table(star: StarSchema, table: str) -> DataFrame:
    """Return the table's bucketed copy if the star schema has one, otherwise the table itself."""
    return star.get(BUCKETED_TABLE_NAMES.get(table), star[table])
