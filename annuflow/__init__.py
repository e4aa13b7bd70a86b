"""annuflow: annuity-brochure extraction, scenario and chat analytics on Apache Spark.

Every job is a ``DataFrame -> DataFrame`` transformation over the raw tables of the
workload (uploads, parser envelopes, model calls, scenarios, edit events, chat logs).
The ``plans`` package chains them into the extraction run that writes the parsed,
responses and features tables; ``streaming`` keeps the same results current with
Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
