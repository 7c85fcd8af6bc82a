"""statframe: role-aware statistical dataset processing on Spark.

Datasets are DataFrames whose columns carry a role (identifier, measure or
attribute) in their metadata. Operators in :mod:`statframe.operators` use
those roles to align datasets, aggregate, validate and roll up hierarchies;
:mod:`statframe.jobs` runs whole jobs from a job file; :mod:`statframe.plans`
holds the production analyses; :mod:`statframe.streaming` keeps tables current
from arriving files.
"""

from .roles import (
    ATTRIBUTE,
    IDENTIFIER,
    MEASURE,
    VIRAL_ATTRIBUTE,
    StructureError,
    attributes,
    identifiers,
    measures,
    roles,
    set_roles,
)

__all__ = [
    "ATTRIBUTE",
    "IDENTIFIER",
    "MEASURE",
    "VIRAL_ATTRIBUTE",
    "StructureError",
    "attributes",
    "identifiers",
    "measures",
    "roles",
    "set_roles",
]
