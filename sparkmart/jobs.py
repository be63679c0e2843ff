"""Registry of the jobs that can be run by name.

A job is a public function `(spark, source_dir, ...) -> DataFrame` in one of the modules below.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sparkmart.landing import inspection, intake, snapshots
from sparkmart.mining import baskets, demand, recommendations, segments
from sparkmart.plans import (
    catalog,
    dimension_history,
    dimension_loads,
    exports,
    fact_loads,
    fact_repairs,
    fact_upsert,
    item_history,
    landed_runs,
    order_fact,
    runs,
    summary,
    views,
)
from sparkmart.quality import (
    audits,
    control_totals,
    estimates,
    history_audits,
    profiles,
)
from sparkmart.reports import (
    customer_reports,
    revenue_reports,
    source_reports,
    star_reports,
    supplier_reports,
)
from sparkmart.streaming import line_totals, order_matching, star_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    runs,
    dimension_loads,
    dimension_history,
    fact_loads,
    fact_repairs,
    fact_upsert,
    item_history,
    landed_runs,
    order_fact,
    summary,
    views,
    catalog,
    exports,
    intake,
    inspection,
    snapshots,
    star_streams,
    line_totals,
    order_matching,
    source_reports,
    star_reports,
    supplier_reports,
    revenue_reports,
    customer_reports,
    profiles,
    estimates,
    audits,
    history_audits,
    control_totals,
    baskets,
    demand,
    segments,
    recommendations,
)


def _is_job(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "source_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not name.startswith("_")
    )


JOBS: dict[str, Job] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and _is_job(name, function)
}
