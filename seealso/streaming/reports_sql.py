"""DuckDB SQL for the expected output of the report stream once all responses have arrived."""

from seealso.plans.reports_sql import LOAD_PAGE_REPORTS

STREAM_PAGE_REPORTS = LOAD_PAGE_REPORTS
