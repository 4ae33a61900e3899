"""DataFrame-to-DataFrame transformations. Paths and publishing are handled by ``claimlens.plans``.

Most are lazy. Those that number, rank or iterate trigger jobs when called and materialize intermediate results in
working storage.
"""
