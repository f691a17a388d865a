"""profitlens: explain why profit changed, as Spark jobs.

Given income statements for any number of companies (a revision log of
ledger postings) or banks (wide panels), profitlens compares every period
with the previous quarter, the same quarter a year earlier or the trailing
four-quarter mean, and splits the change in profit before tax among gross
margin, overhead, interest, fees, provisions and one-off items. Reports,
rankings, bridges and trends are built on the scored tables.

Packages:

* ``profitlens.sources`` - table readers, CSV layouts, scored-table writers;
* ``profitlens.functions`` - column expressions (rounding, guarded division, periods);
* ``profitlens.operators`` - ledger resolution, panels, baselines, the attribution kernel, reports;
* ``profitlens.plans`` - end-to-end jobs (corporate scoring, bank batch, screens);
* ``profitlens.streaming`` - incremental upsert of the ledger and rescoring.
"""

__version__ = "0.1.0"
