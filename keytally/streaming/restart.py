"""Restart policies that control whether and when a failed job is retried."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Literal, NamedTuple, Protocol

from py4j.protocol import Py4JError, Py4JJavaError

from keytally.functions.clock import SECOND_MS

logger = logging.getLogger(__name__)


class RestartPolicy(Protocol):
    """Decides whether to restart a job based on its failure history."""

    def wait_ms(self, failure_times_ms: Sequence[float]) -> int | None:
        """Return the delay before the next attempt, or None to stop retrying.

        ``failure_times_ms`` holds each failure's time since the start of the run, oldest first.
        """


@dataclass(frozen=True)
class FixedDelay:
    """Restarts at most ``restarts`` times, waiting ``delay_ms`` after each failure."""

    restarts: int = 3
    delay_ms: int = 2_000

    def wait_ms(self, failure_times_ms: Sequence[float]) -> int | None:
        return self.delay_ms if len(failure_times_ms) <= self.restarts else None


@dataclass(frozen=True)
class FailureRate:
    """Restarts after ``delay_ms`` until more than ``max_failures`` occur within ``interval_ms``.

    With the defaults, the delay spaces failures so far apart that the limit is never exceeded.
    """

    max_failures: int = 5
    interval_ms: int = 5_000
    delay_ms: int = 5_000

    def wait_ms(self, failure_times_ms: Sequence[float]) -> int | None:
        recent_ms = failure_times_ms[-(self.max_failures + 1) :]
        rate_exceeded = (
            len(recent_ms) > self.max_failures
            and recent_ms[-1] - recent_ms[0] <= self.interval_ms
        )
        return None if rate_exceeded else self.delay_ms


@dataclass(frozen=True)
class Unlimited:
    """Restarts indefinitely, or until the run has lasted ``deadline_ms`` if that is set."""

    delay_ms: int = 1_000
    deadline_ms: int | None = None

    def wait_ms(self, failure_times_ms: Sequence[float]) -> int | None:
        deadline_reached = (
            self.deadline_ms is not None and failure_times_ms[-1] >= self.deadline_ms
        )
        return None if deadline_reached else self.delay_ms


NO_RESTART = FixedDelay(restarts=0)


class Attempt(NamedTuple):
    """The outcome of a single job attempt."""

    number: int
    outcome: Literal["finished", "restarted", "gave_up"]
    wait_ms: int | None = None
    error: Exception | None = None


def log_attempt(attempt: Attempt) -> None:
    """Log the outcome of an attempt, including any error."""
    if attempt.outcome == "finished":
        logger.info("attempt %d finished", attempt.number)
    elif attempt.outcome == "restarted":
        message = "attempt %d failed, restarting in %d ms: %s"
        logger.warning(message, attempt.number, attempt.wait_ms, attempt.error)
    else:
        logger.error("attempt %d failed, giving up: %s", attempt.number, attempt.error)


def run_with_restarts(
    job: Callable[[], None],
    policy: RestartPolicy,
    on_attempt: Callable[[Attempt], None] = log_attempt,
    clock: Callable[[], float] = time.monotonic,
    sleep: Callable[[float], None] = time.sleep,
    restart_on: type[Exception] = Exception,
) -> None:
    """Run ``job`` until it succeeds, or re-raise its last error once ``policy`` stops retrying.

    Errors that are not instances of ``restart_on`` are re-raised immediately.
    """
    start_time = clock()
    failure_times_ms: list[float] = []
    for attempt_number in count(1):
        try:
            job()
        except Exception as error:
            failure_times_ms.append((clock() - start_time) * SECOND_MS)
            is_retryable = isinstance(
                error, restart_on
            ) and not _is_jvm_connection_error(error)
            wait_ms = policy.wait_ms(failure_times_ms) if is_retryable else None
            if wait_ms is None:
                on_attempt(Attempt(attempt_number, "gave_up", error=error))
                raise
            on_attempt(Attempt(attempt_number, "restarted", wait_ms, error))
            sleep(wait_ms / SECOND_MS)
        else:
            on_attempt(Attempt(attempt_number, "finished"))
            return


def _is_jvm_connection_error(error: Exception) -> bool:
    """Return whether a Py4J call failed because the JVM died or the user interrupted the call."""
    is_gateway_error = isinstance(error, Py4JError | ConnectionRefusedError)
    return is_gateway_error and not isinstance(error, Py4JJavaError)
