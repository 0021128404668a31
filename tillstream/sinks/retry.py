"""Retry helper for remote calls."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

log = logging.getLogger(__name__)
Result = TypeVar("Result")


def with_retries(
    func: Callable[[], Result],
    retryable_errors: tuple[type[Exception], ...],
    max_retries: int,
    backoff_seconds: float,
) -> Result:
    """Call `func`, retrying the given errors with exponential backoff. The final attempt's error propagates."""
    for attempt in range(max_retries):
        try:
            return func()
        except retryable_errors as error:
            log.warning(
                "attempt %d of %d failed: %s", attempt + 1, max_retries + 1, error
            )
            time.sleep(backoff_seconds * 2**attempt)
    return func()
