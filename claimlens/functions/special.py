"""Special mathematical functions that Spark does not provide."""

import math

from claimlens.functions.sql import double

_SHIFT = 8


def log_gamma(x: str) -> str:
    """Approximate the log-gamma function for positive ``x`` to about nine decimal places.

    Stirling's series is accurate for large arguments, so evaluate it at ``x + 8`` and shift back by recurrence.
    """
    z = f"({x} + {_SHIFT}D)"
    series = f"(1D / 12 - (1D / 360 - 1D / 1260 / ({z} * {z})) / ({z} * {z})) / {z}"
    rising_factorial = " * ".join(f"({x} + {offset}D)" for offset in range(_SHIFT))
    return f"(({z} - 0.5D) * ln({z}) - {z} + {double(math.log(math.tau) / 2)} + {series} - ln({rising_factorial}))"
