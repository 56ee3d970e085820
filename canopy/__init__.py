"""canopy: hierarchy analytics on Spark DataFrames.

Turns parent/child adjacency rows (cost centers, org charts, parts structures)
into root-to-node paths, answers subtree and ancestor questions over those
paths, rolls facts up to every level of a ragged tree, and flattens paths into
``level1..levelN`` columns for BI tools.  Everything is expressed with the
DataFrame API so Catalyst plans and Spark executes it on the cluster.
"""

from canopy.operators.traverse import CycleError, walk_chains
from canopy.operators.paths import (
    ancestor_pairs,
    max_depth,
    subtree,
)
from canopy.operators.levels import flatten_levels
from canopy.operators.measures import (
    credit_totals,
    node_total_breakdown,
    rollup_for_node,
    sum_under,
)

__all__ = [
    "CycleError",
    "walk_chains",
    "ancestor_pairs",
    "max_depth",
    "subtree",
    "flatten_levels",
    "credit_totals",
    "node_total_breakdown",
    "rollup_for_node",
    "sum_under",
]
