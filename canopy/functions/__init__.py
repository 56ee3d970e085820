"""Column expressions over path arrays (root first, node last)."""

from canopy.functions.paths import (
    ends_at,
    path_contains,
    path_depth,
    path_element,
    path_from_json,
    path_last,
    path_position,
    path_text,
    path_to_json,
    strictly_below,
)

__all__ = [
    "ends_at",
    "path_contains",
    "path_depth",
    "path_element",
    "path_from_json",
    "path_last",
    "path_position",
    "path_text",
    "path_to_json",
    "strictly_below",
]
