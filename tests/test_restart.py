"""Tests for restart policies, using a fake clock that advances only on sleep."""

import pytest
from py4j.protocol import Py4JNetworkError

from keytally.streaming.restart import (
    NO_RESTART,
    FailureRate,
    FixedDelay,
    Unlimited,
    run_with_restarts,
)


def run_with_restart_policy(policy, failures):
    """Run a job that fails `failures` times; return its attempts and restart delays in seconds."""
    attempts, waits = [], []

    def job():
        if len(attempts) < failures:
            raise OSError(f"failure {len(attempts) + 1}")

    try:
        run_with_restarts(
            job, policy, attempts.append, lambda: sum(waits), waits.append
        )
    except OSError as error:
        assert error is attempts[-1].error
    else:
        assert attempts[-1].outcome == "finished"
    return attempts, waits


@pytest.mark.parametrize(
    ("policy", "failures", "waits", "outcome"),
    [
        (NO_RESTART, 0, [], "finished"),
        (NO_RESTART, 1, [], "gave_up"),
        (FixedDelay(), 3, [2] * 3, "finished"),
        (FixedDelay(), 4, [2] * 3, "gave_up"),
        (FailureRate(), 100, [5] * 100, "finished"),
        (FailureRate(2, 60_000, 1_000), 100, [1] * 2, "gave_up"),
        (FailureRate(2, 1_999, 1_000), 100, [1] * 100, "finished"),
        (FailureRate(0), 1, [], "gave_up"),
        (Unlimited(), 1_000, [1] * 1_000, "finished"),
        (Unlimited(deadline_ms=4_500), 1_000, [1] * 5, "gave_up"),
    ],
)
def test_restart_policy_delays_and_outcome(policy, failures, waits, outcome):
    attempts, actual_waits = run_with_restart_policy(policy, failures)
    assert actual_waits == waits
    restarts = [
        (number, "restarted", 1_000 * wait) for number, wait in enumerate(waits, 1)
    ]
    assert [attempt[:3] for attempt in attempts] == [
        *restarts,
        (len(waits) + 1, outcome, None),
    ]


@pytest.mark.parametrize(
    "error", [KeyboardInterrupt, Py4JNetworkError, ConnectionRefusedError]
)
def test_does_not_restart_on_interrupt_or_lost_session(error):
    def job():
        raise error

    with pytest.raises(error):
        run_with_restarts(job, Unlimited())
