"""rxedges: drug-disease indication and contraindication lists built on Spark.

The library turns regulatory drug labels (zipped SPL XML archives), the EMA
medicines table and the PMDA approvals list into linked, de-duplicated
drug-disease lists, pushes them down a disease ontology and reports coverage.
Every step is a DataFrame transformation; Python runs only inside tasks where
archives, XML or workbooks must be decoded.
"""

from rxedges.session import Workspace

__all__ = ["Workspace"]
