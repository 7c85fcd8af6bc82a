"""Role-aware operators over DataFrames; each returns a new DataFrame."""

from .aggregates import aggr, aggregate
from .algebra import (
    add,
    boolean,
    combine,
    compare,
    concat,
    divide,
    if_then_else,
    map_measures,
    mod,
    multiply,
    subtract,
)
from .analytic import analytic, lag, lead, rank, ratio_to_report
from .clauses import calc, drop, filter_rows, keep, keep_drop_rename, member, pivot, rename, subspace, unpivot
from .estimation import calibrate, draw_sample, estimate_totals, protect_cells, unit_rates
from .hierarchies import (
    HierarchyRule,
    check_hierarchy,
    hierarchy,
    load_hierarchy,
    rebuild_aggregates,
    rule_levels,
    ruleset_closure,
    ruleset_codes,
)
from .joins import cross_join, exists_in, full_join, inner_join, left_join
from .matching import near_names, plain_name, smallest_reachable
from .order_stats import group_median, group_quantiles, null_safe_join, rank_within, value_counts
from .sets import intersect, setdiff, symdiff, union
from .timeseries import fill_time_series, flow_to_stock, period_indicator, seasonal_adjustment, stock_to_flow, time_agg, timeshift
from .validation import DatapointRule, check, check_datapoint

__all__ = [
    "DatapointRule",
    "HierarchyRule",
    "add",
    "aggr",
    "aggregate",
    "analytic",
    "boolean",
    "calc",
    "check",
    "check_datapoint",
    "check_hierarchy",
    "combine",
    "compare",
    "concat",
    "cross_join",
    "divide",
    "drop",
    "calibrate",
    "draw_sample",
    "estimate_totals",
    "exists_in",
    "fill_time_series",
    "filter_rows",
    "flow_to_stock",
    "full_join",
    "group_median",
    "group_quantiles",
    "hierarchy",
    "if_then_else",
    "inner_join",
    "intersect",
    "keep",
    "keep_drop_rename",
    "lag",
    "lead",
    "left_join",
    "load_hierarchy",
    "map_measures",
    "member",
    "mod",
    "multiply",
    "null_safe_join",
    "period_indicator",
    "pivot",
    "protect_cells",
    "rank",
    "rank_within",
    "ratio_to_report",
    "rebuild_aggregates",
    "rename",
    "rule_levels",
    "ruleset_closure",
    "ruleset_codes",
    "seasonal_adjustment",
    "setdiff",
    "stock_to_flow",
    "subspace",
    "subtract",
    "symdiff",
    "time_agg",
    "timeshift",
    "union",
    "unpivot",
    "value_counts",
    "unit_rates",
    "near_names",
    "plain_name",
    "smallest_reachable",
]
