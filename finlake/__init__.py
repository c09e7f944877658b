"""finlake: financial planning and analysis reports as Spark DataFrame jobs.

The package turns raw finance extracts (general ledger, payables, receivables,
budget and expense claims) into validated tables and the dashboard, digest and
question-answering results a finance team reads, expressed with the DataFrame
API so that Catalyst plans them and Spark scales them out.

Subpackages:

* ``sources``   - reading extracts with their declared schemas, CSV ingest, sinks.
* ``functions`` - Column expressions: percentages, money text, aging buckets,
                  white-space handling, masking and column encryption.
* ``operators`` - DataFrame -> DataFrame reports and table maintenance steps.
* ``plans``     - multi-step jobs: loads, question answering, read-only SQL.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``jobs``      - one function per named report, taking (spark, root folder).
"""

__version__ = "0.1.0"
