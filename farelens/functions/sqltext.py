"""Helpers for composing the reference SQL statements kept beside the operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping


def retarget(sql: str, ctes: Iterable[str], prefix: str, sources: Mapping[str, str]) -> str:
    """Rename the CTEs ``ctes`` with ``prefix`` and point source tables elsewhere.

    Lets one block of CTEs be instantiated twice in a statement, for example once over
    the full population and once over the pruned one.
    """
    mapping = {name: prefix + name for name in ctes}
    mapping.update(sources)
    pattern = re.compile(r"\b(" + "|".join(re.escape(k) for k in sorted(mapping, key=len, reverse=True)) + r")\b")
    return pattern.sub(lambda m: mapping[m.group(1)], sql)
