"""Internal rate of return (IRR) of a disbursement and its repayments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Annual growth factors outside this range indicate data errors.
LEAST_FACTOR, GREATEST_FACTOR = 0.01, 100.0

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-12


def annual_growth_factor(cash_flows: Column, principal: Column) -> Column:
    """Solve for the annual growth factor x (1 + IRR) such that ``sum(amount / x ** years) == principal``.

    ``cash_flows`` is a non-empty array of structs with positive ``years`` and ``amount``. Returns
    null if x is outside the range ``LEAST_FACTOR`` to ``GREATEST_FACTOR``.

    The log present value is convex and decreasing in ln x, so Newton's method converges from any
    initial guess, usually in five iterations. The solver is vectorized over all loans in an Arrow batch.
    """

    # Nested functions are serialized by value, so executors do not need this package installed.
    def solve(schedules: pa.Array, principals: pa.Array) -> pa.Array:
        lengths = schedules.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        years, amounts = (
            schedules.flatten().field(name).to_numpy() for name in ("years", "amount")
        )
        log_shares = np.log(amounts) - np.repeat(np.log(principals.to_numpy()), lengths)

        log_factor = np.zeros(len(lengths))
        for _ in range(_MAX_ITERATIONS):
            log_values = log_shares - np.repeat(log_factor, lengths) * years
            # Log-sum-exp: subtract each loan's maximum before exponentiating to avoid overflow.
            max_log_value = np.maximum.reduceat(log_values, offsets)
            scaled_values = np.exp(log_values - np.repeat(max_log_value, lengths))
            total = np.add.reduceat(scaled_values, offsets)
            residual = max_log_value + np.log(total)
            log_factor += (
                residual * total / np.add.reduceat(scaled_values * years, offsets)
            )
            if not np.any(np.abs(residual) > _TOLERANCE):
                break

        clipped = np.clip(log_factor, np.log(LEAST_FACTOR), np.log(GREATEST_FACTOR))
        return pa.array(
            np.exp(clipped),
            mask=~np.isclose(log_factor, clipped, rtol=0, atol=_TOLERANCE),
        )

    return arrow_udf(solve, "double")(cash_flows, principal)
