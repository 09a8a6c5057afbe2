"""tutorstar: a PySpark pipeline that turns a tutoring business's daily text drops into a
type-2 star schema (session facts, error log, student and tutor dimensions) and gold reports.

Layout:
  sources/    reading the landed tables and text drops, writing drops and extracts
  functions/  column expressions: code repair, unit repair, clocks, calendars, text rendering
  operators/  reusable DataFrame operators: emission ranking, dense keys, type-2 maintenance,
              activity periods
  plans/      the jobs and reports, each a DataFrame-returning function
  streaming/  the Structured Streaming ingestion of landed drops
"""

__all__ = ["settings"]
