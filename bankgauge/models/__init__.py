"""Fitted models: loan defaults, rating downgrades, peer groups and robust trends."""


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""
