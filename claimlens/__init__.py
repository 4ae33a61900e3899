"""Spark jobs for analyzing denied health insurance claims.

Insurers (*issuers*) file annual counts of claims received, denied and appealed. This package normalizes those
filings, benchmarks issuers, estimates claim value from payment data, and estimates the value of appeals and
denial prevention to the hospitals (*providers*) that submit the claims.
"""

__version__ = "0.1.0"
