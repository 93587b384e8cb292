"""Rate of return expressions."""

DAYS_PER_YEAR = 365

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-11


def continuous_yield(cash_flows: str) -> str:
    """Solve for the continuously compounded annual rate that discounts ``cash_flows`` to the principal.

    ``cash_flows`` is an array of ``(years, log_share)``: the time of each payment and the log of its amount as a
    fraction of the principal. Newton's method is applied to the log of the present value, which is convex and
    nearly linear, so it converges in a few iterations from any initial guess. Factoring out the largest term
    (log-sum-exp) prevents overflow even at extreme rates. The query fails if the solver does not converge.
    """
    exponent = "(flow.log_share - guess.rate * flow.years)"
    newton_step = "((sums.peak + ln(sums.value)) * sums.value / sums.timed_value)"
    next_guess = f"""aggregate(
        {cash_flows},
        struct(array_max(transform({cash_flows}, flow -> {exponent})) AS peak, 0D AS value, 0D AS timed_value),
        (sums, flow) -> struct(
            sums.peak AS peak,
            sums.value + exp({exponent} - sums.peak) AS value,
            sums.timed_value + exp({exponent} - sums.peak) * flow.years AS timed_value),
        sums -> struct(guess.rate + {newton_step} AS rate, abs({newton_step}) <= {_TOLERANCE} * (1 + abs(guess.rate)) AS done))"""
    return f"""aggregate(
        sequence(1, {_MAX_ITERATIONS}),
        struct(0D AS rate, false AS done),
        (guess, step_no) -> IF(guess.done, guess, {next_guess}),
        guess -> IF(guess.done IS FALSE, raise_error('the yield did not converge'), guess.rate))"""
