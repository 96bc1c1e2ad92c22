"""Data quality reporting. Jobs report excluded data through the `respframe` logger."""

import logging
from collections.abc import Mapping

log = logging.getLogger("respframe")


def log_metrics(title: str, metrics: Mapping[str, object]) -> None:
    """Log `metrics` on one line and expose them to handlers as the log record's `figures` attribute."""
    message = ", ".join(f"{name}={value}" for name, value in metrics.items())
    log.info("%s: %s", title, message, extra={"title": title, "figures": dict(metrics)})
