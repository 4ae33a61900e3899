"""Registry of all queries, keyed by name."""

import inspect

from claimlens.queries import (
    claims,
    denials,
    estimates,
    filings,
    ingest,
    jobs,
    pricing,
    quality,
    star,
    valuation,
)

QUERIES = {
    name: query
    for module in (
        jobs,
        ingest,
        filings,
        quality,
        denials,
        pricing,
        valuation,
        claims,
        star,
        estimates,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
