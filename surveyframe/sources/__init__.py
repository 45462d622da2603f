"""Readers: typed tables, delimited files and raw delivered text."""

from surveyframe.sources.tables import read_table, survey_tables
from surveyframe.sources.delimited import read_delimited

__all__ = ["read_table", "survey_tables", "read_delimited"]
