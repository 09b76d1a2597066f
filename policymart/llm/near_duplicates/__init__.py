"""Near-duplicate document detection and removal using a chosen-path set similarity join."""

from policymart.llm.near_duplicates.join import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from policymart.llm.near_duplicates.sketches import ChosenPaths

__all__ = ["ChosenPaths", "drop_near_duplicates", "near_duplicate_groups"]
