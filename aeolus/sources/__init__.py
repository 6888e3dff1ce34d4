"""Readers for stored tables and landed documents."""

from aeolus.sources.tables import MEASURES, SCHEMAS, read_table, read_stations
from aeolus.sources.archive import clean_observations, observations, with_zone
from aeolus.sources.feeds import accepted_documents, document_verdicts, landed_documents, judge_documents

__all__ = [
    "MEASURES", "SCHEMAS", "read_table", "read_stations", "clean_observations",
    "observations", "with_zone", "accepted_documents", "document_verdicts", "landed_documents",
    "judge_documents",
]
