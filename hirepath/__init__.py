"""Recruiting-funnel analytics on Spark.

The library turns raw recruiting tables (job roles, candidates, a log of candidate stays in
funnel stages, interview scorecards and a market pay map) into funnel, stage-aging, weekly,
data-quality and KPI reports. Every operator is a lazy ``DataFrame -> DataFrame`` function built
from Spark built-ins, so the same code runs in local mode and on a cluster; only the load and
export jobs trigger actions.
"""

from hirepath.spec import DEFAULT_SPEC, FunnelSpec

__all__ = ["DEFAULT_SPEC", "FunnelSpec"]
