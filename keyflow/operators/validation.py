"""Document rules of the movie collection, checked per row.

A movie document needs a string ``id``; ``title`` and ``releaseYear`` must be strings when present
(null is not a string); other fields are allowed. Each broken rule yields a code, so rejected rows
can be routed to quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.functions.json import kind

# Error codes, one per rule.
MISSING_ID = "missing_id"
ID_TYPE = "id_type"
TITLE_TYPE = "title_type"
YEAR_TYPE = "releaseYear_type"
NOT_JSON = "not_json"


def document_errors(doc: Column, root: str = "$") -> Column:
    """Sorted codes of the rules a variant document breaks; empty when it is valid."""
    def at(name: str) -> Column:
        return kind(doc, f"{root}.{name}")

    checks = [
        F.when(at("id").isNull(), F.lit(MISSING_ID)),
        F.when(at("id").isNotNull() & (at("id") != "STRING"), F.lit(ID_TYPE)),
        F.when(at("title").isNotNull() & (at("title") != "STRING"), F.lit(TITLE_TYPE)),
        F.when(at("releaseYear").isNotNull() & (at("releaseYear") != "STRING"), F.lit(YEAR_TYPE)),
    ]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
