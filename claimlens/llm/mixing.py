"""Mix sources to target weights by upsampling and downsampling their documents, using only Spark SQL.

Call :func:`source_sizes`, add a ``weight`` per source (directly or with :func:`with_cycled_weights`), then call
:func:`with_rates` and :func:`mix`. Sizes are word counts, and a null text has size 0. A null source is treated like any
other. The source table is never collected to the driver, so there is no limit on the number of sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_count, xxhash64

from claimlens.functions.sql import with_columns, double, aggregate_by
from claimlens.llm.rows import nest_columns, unnest_columns, uniform
from claimlens.llm.texts import WORD_PATTERN, null_to_empty
from claimlens.operators.ordering import with_dense_key
from claimlens.operators.skew import salted_left_join
from claimlens.storage import materialize_table

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def with_size(docs: DataFrame) -> DataFrame:
    """Add or replace ``size``, the number of words in the whole text."""
    return docs.withColumn(
        "size", regexp_count(null_to_empty(), lit(WORD_PATTERN)).cast("bigint")
    )


def source_sizes(sized_docs: DataFrame) -> DataFrame:
    """Return one row per ``source`` with its total word count as ``source_size``."""
    return materialize_table(
        aggregate_by(sized_docs, ["source"], source_size="sum(size)")
    )


def with_cycled_weights(
    sources: DataFrame, weights: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    numbered = with_dense_key(
        sources.select("source", "source_size", _source_key().alias("key")),
        "turn",
        ["key"],
    )
    weight_expr = (
        f"array({', '.join(map(double, weights))})[int((turn - 1) % {len(weights)})]"
    )
    return numbered.selectExpr("source", "source_size", f"{weight_expr} AS weight")


def with_rates(
    sources: DataFrame, fraction: float = 1.0, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Add each source's ``target`` word count and the sampling ``rate`` needed to reach it.

    A ``fraction`` of all words is allocated by weight. Each source is capped at ``max_repeats`` times its size, and any
    excess is redistributed by weight until none exceeds its cap. Sources with no words or no weight get a target of 0.
    """
    sources = with_columns(sources, weight="greatest(double(weight), 0D)")
    cap = f"{max_repeats} * source_size"
    scale = 0.0
    while True:
        is_capped = f"{cap} <= {double(scale)} * weight"
        remaining_budget = (
            f"{double(fraction)} * sum(source_size) - sum(IF({is_capped}, {cap}, 0))"
        )
        (next_scale,) = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target_expr = f"least(double({cap}), {double(scale)} * weight)"
    return with_columns(
        sources,
        target=target_expr,
        rate=f"coalesce(try_divide({target_expr}, source_size), 0D)",
    )


def sampling_hash(seed: int = 0) -> Column:
    """Hash each document's id, or its text if the id is null, to a value in [0, 1) for reproducible sampling."""
    return uniform(coalesce(col("doc_id"), xxhash64("text")), lit(seed))


def with_copy_counts(
    docs: DataFrame, rates: DataFrame, sample_value: Column
) -> DataFrame:
    """Add or replace ``copies``, the document's count in the mix, and its source's ``source_size`` and ``target``.

    ``copies`` is the integer part of the rate, plus one if ``sample_value`` from :func:`sampling_hash` is below the
    fractional part. Duplicate rows are counted separately and treated alike. Sources not in ``rates`` get no copies.
    """
    return unnest_columns(
        _compute_copy_counts(docs, rates, sample_value),
        "source_size",
        "target",
        "copies",
    )


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row unchanged, id included, by its :func:`with_copy_counts` count. Empty input gives empty output."""
    return unnest_columns(
        _compute_copy_counts(docs, rates, sampling_hash(seed)).selectExpr(
            "row", "explode(array_repeat(true, copies))"
        )
    )


def _compute_copy_counts(
    docs: DataFrame, rates: DataFrame, sample_value: Column
) -> DataFrame:
    keyed_rates = rates.select(
        _source_key().alias("key"), "source_size", "target", "rate"
    )
    joined = salted_left_join(
        nest_columns(docs, key=_source_key(), lot=sample_value),
        keyed_rates,
        "key",
        "lot",
    )
    return with_columns(
        joined, copies="coalesce(int(floor(rate)) + int(lot < rate - floor(rate)), 0)"
    )


def _source_key() -> Column:
    """Return a non-null join and sort key for ``source`` that orders null sources last."""
    return coalesce(concat(lit("0"), col("source")), lit("1"))
