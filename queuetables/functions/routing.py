"""Column helpers for routing keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account traffic is routed as 'acct.<digits>.<anything>'.
ACCOUNT_ROUTING_PATTERN = r"^acct\.([0-9]+)\."


def routing_account_id(routing_key: str | Column = "routing_key") -> Column:
    """The account id in an ``acct.<digits>.<suffix>`` routing key, else null."""
    rk = F.col(routing_key) if isinstance(routing_key, str) else routing_key
    digits = F.regexp_extract(rk, ACCOUNT_ROUTING_PATTERN, 1)
    return F.when(rk.rlike(ACCOUNT_ROUTING_PATTERN), digits.try_cast("bigint"))
