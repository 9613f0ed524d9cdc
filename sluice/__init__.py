"""Spark-native validation, staging and KPI engine for retail distribution feeds.

The library turns six landed feeds (point-of-sale lines, reefer telemetry,
warehouse scans and three ERP change logs) into audited raw tables, staged
tables, type-2 history, facts, marts and parameterised KPIs.  Every step is a
DataFrame transformation, so Catalyst plans and distributes the work.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
