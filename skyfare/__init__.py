"""skyfare: Spark jobs that land US air-travel statistics and build a market panel.

The package has two families of jobs:

* landing jobs (``skyfare.plans.landing``, ``skyfare.plans.supporting``) turn raw
  ticket samples, traffic reports, carrier filings, price series and census
  tables into typed, pruned tables partitioned by period;
* panel jobs (``skyfare.plans.panel``, ``skyfare.plans.markets``) clean fare
  records, aggregate them to carrier-market-quarter products, join capacity
  and fuel prices, and measure market structure.

Every job is a pure ``DataFrame -> DataFrame`` composition; writing is a
separate step (``skyfare.plans.storage``).
"""

__all__ = ["constants"]
