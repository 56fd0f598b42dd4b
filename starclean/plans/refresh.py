"""Full refresh of a stored star schema, skipped if the new one violates constraints."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starclean.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A fact table and its dimensions, keyed by table name. Newly built or read from a warehouse.
StarSchema = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: the built star schema, violations per constraint, and row counts."""

    star: StarSchema
    violations: Mapping[str, int]
    sizes: Mapping[str, int] = field(default_factory=dict)

    @property
    def published(self) -> bool:
        """Whether the star schema has no violations and therefore replaces the stored one."""
        return not self.violations


def publish(warehouse: Warehouse, refresh: RefreshResult) -> RefreshResult:
    """Replace all stored star schema tables at once, or log the violations and write nothing."""
    if refresh.sizes:
        log.info("Built a star for %s: %s", warehouse.location, refresh.sizes)
    if refresh.published:
        warehouse.replace(refresh.star)
    else:
        log.warning(
            "Left %s as it was. Violations: %s", warehouse.location, refresh.violations
        )
    return refresh
